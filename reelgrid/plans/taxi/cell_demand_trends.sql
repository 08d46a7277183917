-- uses: assign_cells, valid_pickups
WITH seen AS (
    SELECT c.x, c.y, pickup_time::DATE - DATE '2011-01-01' AS d, count(*) AS n
    FROM assign_cells c JOIN valid_pickups USING (trip_id)
    WHERE in_cube AND pickup_time::DATE BETWEEN DATE '2011-01-01' AND DATE '2011-03-31'
    GROUP BY ALL
), daily AS (
    SELECT x, y, d, d % 7 AS weekday, coalesce(n, 0) AS n
    FROM (FROM (SELECT DISTINCT x, y FROM seen), range(90) r(d)) LEFT JOIN seen USING (x, y, d)
), pairs AS (
    SELECT x, y, sum(sign(b.n - a.n))::BIGINT AS s, median((b.n - a.n) / ((b.d - a.d) / 7)) AS weekly_change
    FROM daily a JOIN daily b USING (x, y, weekday)
    WHERE a.d < b.d
    GROUP BY ALL
), spreads AS (
    SELECT x, y, sum(side * t * (t - 1) * (2 * t + 5)) / 18 AS v, sum(pickups)::BIGINT AS pickups
    FROM (
        SELECT x, y, 1 AS side, count(*) AS t, sum(n) AS pickups FROM daily GROUP BY x, y, weekday
        UNION ALL SELECT x, y, -1, count(*), 0 FROM daily GROUP BY x, y, weekday, n
    )
    GROUP BY ALL
)
SELECT x, y, pickups, s, CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt(v) END AS score, weekly_change,
       CASE WHEN score >= 1.96 THEN 'rising' WHEN score <= -1.96 THEN 'falling' ELSE 'steady' END AS trend
FROM pairs JOIN spreads USING (x, y)
