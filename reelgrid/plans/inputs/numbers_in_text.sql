-- Each geometry text as a list of numbers, with null for a piece that isn't a finite number.
SELECT source, id, text,
       [CASE WHEN regexp_full_match(piece, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(piece AS DOUBLE))
             THEN try_cast(piece AS DOUBLE) END
        FOR piece IN [regexp_replace(padded, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                      FOR padded IN string_split(text, ',')]] AS n
FROM (
    SELECT 'points' AS source, point_id AS id, split_part(line, chr(9), 1) AS text FROM points
    UNION ALL SELECT 'rectangles', rect_id, split_part(line, chr(9), 1) FROM rectangles
    UNION ALL SELECT 'zones', zone_id, split_part(line, chr(9), 1) FROM zones
    UNION ALL SELECT 'pickups', trip_id, translate(pickup_point, '()', '') FROM trips
    UNION ALL SELECT 'dropoffs', trip_id, translate(dropoff_point, '()', '') FROM trips
)
