-- The trips with a valid pickup point; the time is null unless it reads back as it was written.
-- uses: numbers_in_text
SELECT trip_id, n[1] AS x, n[2] AS y,
       CASE WHEN pickup_time >= '0001' AND length(pickup_time) = 19
                 AND strftime(try_cast(pickup_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = pickup_time
            THEN try_cast(pickup_time AS TIMESTAMP) END AS pickup_time
FROM trips JOIN numbers_in_text ON id = trip_id
WHERE source = 'pickups' AND list_count(n[1:2]) = 2
