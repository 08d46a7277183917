-- uses: valid_pickups
SELECT *, coalesce(x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090, false) AS in_cube
FROM (
    SELECT trip_id, try_cast(floor(x / 0.01e0) AS INT) AS x, try_cast(floor(y / 0.01e0) AS INT) AS y,
           day(pickup_time)::INT AS z, dayofyear(pickup_time)::INT AS day_of_year
    FROM valid_pickups
    WHERE pickup_time IS NOT NULL
)
