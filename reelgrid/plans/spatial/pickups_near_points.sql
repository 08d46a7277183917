-- uses: valid_pickups, valid_points
SELECT point_id, count(*) AS pickups
FROM valid_points a, valid_pickups b
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.002e0
GROUP BY point_id
