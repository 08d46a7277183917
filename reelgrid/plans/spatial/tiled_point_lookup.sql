-- uses: spatial_distance_query, spatial_range_query
SELECT query_name, point_id, floor(x / 5)::INT AS tile_x, floor(y / 5)::INT AS tile_y
FROM (
    SELECT 'rangequery' AS query_name, * FROM spatial_range_query
    UNION ALL SELECT 'distancequery', * FROM spatial_distance_query
)
