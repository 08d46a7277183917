-- uses: valid_pickups
SELECT pickup_time, x, y
FROM valid_pickups
SEMI JOIN (SELECT min(trip_id) AS trip_id, * EXCLUDE (trip_id) FROM trips GROUP BY ALL) USING (trip_id)
WHERE pickup_time IS NOT NULL
