-- The four catalogue tables keep their own keys, so only fact rows can be set aside.
-- uses: fact_rows
WITH judged AS (
    SELECT table_name, [userid, movieid, tagid, genreid] AS key,
           CASE WHEN list_count([userid, movieid, tagid, genreid, rating, ts]::DOUBLE[])
                     < if(table_name = 'hasagenre', 2, 4) THEN 'null'
                WHEN rating NOT BETWEEN 0 AND 5 THEN 'range'
                WHEN userid IS NOT NULL AND userid NOT IN (SELECT userid FROM users)
                  OR movieid NOT IN (SELECT movieid FROM movies)
                  OR tagid IS NOT NULL AND tagid NOT IN (SELECT tagid FROM taginfo)
                  OR genreid IS NOT NULL AND genreid NOT IN (SELECT genreid FROM genres) THEN 'orphan'
                ELSE 'good' END AS verdict
    FROM fact_rows
    UNION ALL SELECT 'users', [userid], 'good' FROM users
    UNION ALL SELECT 'movies', [movieid], 'good' FROM movies
    UNION ALL SELECT 'taginfo', [tagid], 'good' FROM taginfo
    UNION ALL SELECT 'genres', [genreid], 'good' FROM genres
)
SELECT table_name, count(verdict) AS read_rows,
       count(*) FILTER (verdict = 'null') AS null_rows,
       count(*) FILTER (verdict = 'range') AS range_rows,
       count(*) FILTER (verdict = 'orphan') AS orphan_rows,
       count(*) FILTER (verdict = 'good') - count(DISTINCT key) FILTER (verdict = 'good')
           AS duplicate_rows,
       count(DISTINCT key) FILTER (verdict = 'good') AS loaded_rows
FROM unnest(['users', 'movies', 'taginfo', 'genres', 'ratings', 'tags', 'hasagenre']) t(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
