-- uses: significant_cells
SELECT x, y, sum(days)::INT AS hot_days, min(first_z) AS first_day, max(last_z) AS last_day,
       max(days)::INT AS longest_run, max(g) AS max_g
FROM (
    SELECT x, y, count(*) AS days, min(z) AS first_z, max(z) AS last_z, max(g) AS g
    FROM (SELECT *, z - row_number() OVER (PARTITION BY x, y ORDER BY z) AS run FROM significant_cells)
    GROUP BY x, y, run
)
GROUP BY x, y
