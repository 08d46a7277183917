-- uses: fact_rows
WITH judged AS (
    SELECT table_name,
           (userid IN (SELECT userid FROM users WHERE user_name = '[closed]')
            OR movieid IN (SELECT movieid FROM movies WHERE starts_with(title, '[withdrawn]'))
            OR tagid IN (SELECT tagid FROM taginfo WHERE tag_text = 'spam')
            OR genreid IN (SELECT genreid FROM genres WHERE genre_name = 'Horror')) IS TRUE AS gone
    FROM fact_rows
    UNION ALL SELECT 'users', user_name = '[closed]' FROM users
    UNION ALL SELECT 'movies', starts_with(title, '[withdrawn]') FROM movies
    UNION ALL SELECT 'taginfo', tag_text = 'spam' FROM taginfo
    UNION ALL SELECT 'genres', genre_name = 'Horror' FROM genres
)
SELECT table_name, count(gone) AS rows_before,
       count(*) FILTER (gone) AS rows_deleted, count(*) FILTER (NOT gone) AS rows_after
FROM unnest(['users', 'movies', 'taginfo', 'genres', 'ratings', 'tags', 'hasagenre']) t(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
