-- uses: zone_pickups
SELECT pickup_date,
       (row_number() OVER (PARTITION BY pickup_date ORDER BY pickups DESC, zone_id))::INT AS position,
       zone_id, pickups
FROM (
    SELECT pickup_time::DATE AS pickup_date, zone_id, count(*) AS pickups
    FROM zone_pickups
    WHERE pickup_time IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
