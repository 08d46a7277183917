-- uses: block_steps, valid_pickups
WITH counts AS (
    SELECT cx::INT AS x, cy::INT AS y, dayofyear(pickup_time)::INT AS z, count(*) AS pickups
    FROM (SELECT pickup_time, floor(x / 0.001e0) AS cx, floor(y / 0.001e0) AS cy FROM valid_pickups)
    WHERE pickup_time IS NOT NULL AND cx BETWEEN -74500 AND -73691 AND cy BETWEEN 40500 AND 40909
    GROUP BY ALL
),
moments AS (
    SELECT 121548600e0 AS size, sum(pickups) / size AS mean,
           sqrt(sum(pickups * pickups) / size - mean * mean) AS sd
    FROM counts
),
blocks AS (
    SELECT x + dx AS x, y + dy AS y, z + dz AS z, sum(pickups) AS s
    FROM counts, block_steps
    GROUP BY ALL
)
SELECT x, y, z, pickups, (s - mean * w) / nullif(sd * sqrt((size - w) * w / (size - 1)), 0) AS g
FROM (
    SELECT counts.*, s,
           if(x IN (-74500, -73691), 2, 3) * if(y IN (40500, 40909), 2, 3)
               * if(z IN (1, 366), 2, 3) - 1 AS w
    FROM counts JOIN blocks USING (x, y, z)
), moments
