-- uses: block_steps, clip_to_cube, valid_pickups
WITH counts AS (
    SELECT strftime(pickup_time, '%Y-%m') AS pickup_month, c.x, c.y, z, count(*) AS pickups
    FROM clip_to_cube c JOIN valid_pickups USING (trip_id)
    GROUP BY ALL
),
moments AS (
    SELECT pickup_month, sum(pickups) / 102951 AS mean,
           sqrt(sum(pickups * pickups) / 102951 - mean * mean) AS sd
    FROM counts
    GROUP BY pickup_month
),
blocks AS (
    SELECT pickup_month, x + dx AS x, y + dy AS y, z + dz AS z, sum(pickups) AS s
    FROM counts, block_steps
    GROUP BY ALL
),
scores AS (
    SELECT counts.*,
           if(x IN (-7450, -7370), 2, 3) * if(y IN (4050, 4090), 2, 3) * if(z IN (1, 31), 2, 3) - 1
               AS w,
           (s - mean * w) / nullif(sd * sqrt((102951 - w) * w / 102950), 0) AS g
    FROM counts JOIN blocks USING (pickup_month, x, y, z) JOIN moments USING (pickup_month)
)
SELECT pickup_month,
       (row_number() OVER (PARTITION BY pickup_month ORDER BY g DESC, x, y, z))::INT AS position,
       x, y, z, g
FROM scores
QUALIFY position <= 50
