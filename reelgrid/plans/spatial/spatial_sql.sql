-- uses: spatial_distance_query, spatial_range_query, valid_points, valid_zones
SELECT 'rangequery' AS query_name, point_id, NULL::BIGINT AS zone_id FROM spatial_range_query
UNION ALL
SELECT 'distancequery', point_id, NULL FROM spatial_distance_query
UNION ALL
SELECT 'rangejoinquery', point_id, zone_id
FROM valid_zones JOIN valid_points ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
