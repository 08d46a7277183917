-- uses: zone_pickups
SELECT (row_number() OVER (ORDER BY rectangle))::INT AS position, rectangle, count(*) AS noofpoints
FROM zone_pickups
GROUP BY rectangle
