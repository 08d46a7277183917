-- uses: valid_points
SELECT x, y FROM valid_points
