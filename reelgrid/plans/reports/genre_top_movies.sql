-- uses: genre_links, movie_stats
SELECT genreid,
       (row_number() OVER (PARTITION BY genreid ORDER BY round(average, 9) DESC, movieid))::INT
           AS position,
       movieid, title, countofratings, average
FROM genre_links JOIN movie_stats USING (movieid)
WHERE countofratings >= 10
QUALIFY position <= 10
