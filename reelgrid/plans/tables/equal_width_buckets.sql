WITH ids AS (
    SELECT movieid::HUGEINT AS id, true AS is_left FROM ratings WHERE movieid IS NOT NULL
    UNION ALL SELECT movieid, false FROM movies
)
SELECT i::INT AS bucket,
       lo + (hi - lo) * i / 5 AS lower_bound, lo + (hi - lo) * (i + 1) / 5 AS upper_bound,
       count(*) FILTER (is_left) AS left_rows, count(*) FILTER (NOT is_left) AS right_rows
FROM (SELECT min(id) AS lo, max(id) AS hi, unnest(range(5)) AS i FROM ids HAVING count(*) > 0)
LEFT JOIN ids ON (id - lo) * 5 <= (hi - lo) * (i + 1) AND (i = 0 OR (id - lo) * 5 > (hi - lo) * i)
GROUP BY i, lo, hi
