-- uses: clip_to_cube
SELECT x, y, z, count(*) AS pickups FROM clip_to_cube GROUP BY ALL
