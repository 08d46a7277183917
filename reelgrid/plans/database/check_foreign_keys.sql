-- uses: fact_rows
SELECT table_name, column_name, userid, movieid, tagid, genreid, rating, ts
FROM (
    SELECT *, unnest([
        CASE WHEN userid IS NOT NULL AND userid NOT IN (SELECT userid FROM users) THEN 'userid' END,
        CASE WHEN movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM movies) THEN 'movieid' END,
        CASE WHEN tagid IS NOT NULL AND tagid NOT IN (SELECT tagid FROM taginfo) THEN 'tagid' END,
        CASE WHEN genreid IS NOT NULL AND genreid NOT IN (SELECT genreid FROM genres) THEN 'genreid' END
    ]) AS column_name
    FROM fact_rows
)
WHERE column_name IS NOT NULL
