-- uses: spatial_distance_join, spatial_distance_query, spatial_range_join, spatial_range_query
SELECT 0 AS task_no, 'rangequery' AS query_name, count(*) AS result_count FROM spatial_range_query
UNION ALL SELECT 1, 'rangejoinquery', count(*) FROM spatial_range_join
UNION ALL SELECT 2, 'distancequery', count(*) FROM spatial_distance_query
UNION ALL SELECT 3, 'distancejoinquery', count(*) FROM spatial_distance_join
