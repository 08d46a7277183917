-- uses: zone_pickups
SELECT zone_id, date_trunc('hour', pickup_time) AS hour_start, count(*) AS pickups
FROM zone_pickups
WHERE pickup_time IS NOT NULL
GROUP BY ALL
