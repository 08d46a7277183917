-- uses: valid_points
SELECT * FROM valid_points
WHERE x BETWEEN -93.63173e0 AND -93.359203e0 AND y BETWEEN 33.0183e0 AND 33.219456e0
