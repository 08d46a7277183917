-- A pickup's tile is the shallowest around it that isn't too full.
-- uses: valid_pickups
WITH mapped AS (
    SELECT trip_id, (x + 180) / 360 AS u, (y + 90) / 180 AS v
    FROM valid_pickups
    WHERE u >= 0 AND u < 1 AND v >= 0 AND v < 1
),
tiles AS (
    SELECT trip_id, d::INT AS depth, floor(u * 2 ^ d)::INT AS tile_x, floor(v * 2 ^ d)::INT AS tile_y,
           count(*) OVER (PARTITION BY d, floor(u * 2 ^ d), floor(v * 2 ^ d)) AS pickups
    FROM mapped, range(21) depths(d)
)
SELECT DISTINCT depth, tile_x, tile_y, pickups
FROM tiles
WHERE depth = 20 OR pickups * 100 <= (SELECT count(*) FROM mapped)
QUALIFY depth = min(depth) OVER (PARTITION BY trip_id)
