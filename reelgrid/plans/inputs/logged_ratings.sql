-- The well-formed lines of the rating log.
SELECT seq, batch_no,
       try_cast(f[1] AS BIGINT) AS userid, try_cast(f[2] AS BIGINT) AS movieid,
       try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS ts
FROM (
    SELECT *, [regexp_replace(padded, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               FOR padded IN string_split(line, '::')] AS f
    FROM rating_log
)
WHERE len(f) = 4
  AND list_bool_and([regexp_full_match(f[i], '[+-]?[0-9]+') AND try_cast(f[i] AS BIGINT) IS NOT NULL
                     FOR i IN [1, 2, 4]])
  AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(try_cast(f[3] AS DOUBLE))
