-- uses: numbers_in_text, valid_zones, zone_pickups
SELECT zone_id AS from_zone, to_zone, count(*) AS trip_count
FROM zone_pickups
JOIN (
    SELECT id AS trip_id, zone_id AS to_zone
    FROM numbers_in_text JOIN valid_zones ON n[1] BETWEEN xmin AND xmax AND n[2] BETWEEN ymin AND ymax
    WHERE source = 'dropoffs'
) USING (trip_id)
GROUP BY ALL
