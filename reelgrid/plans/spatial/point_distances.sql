-- The distance between any two points.
-- uses: valid_points
SELECT a.point_id AS left_id, b.point_id AS right_id,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM valid_points a, valid_points b
