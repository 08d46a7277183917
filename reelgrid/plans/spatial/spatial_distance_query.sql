-- uses: valid_points
SELECT point_id, x, y
FROM (SELECT *, x + 88.331492e0 AS dx, y - 32.324142e0 AS dy FROM valid_points)
WHERE sqrt(dx * dx + dy * dy) <= 1
