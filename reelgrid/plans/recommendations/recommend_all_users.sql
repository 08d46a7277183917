-- uses: movie_stats, usable_ratings
WITH means AS (SELECT movieid, avg(rating) AS average FROM usable_ratings GROUP BY movieid),
predicted AS (
    SELECT userid, c.movieid,
           sum((1 - abs(c.average - m.average) / 5) * rating)
               / nullif(sum(1 - abs(c.average - m.average) / 5), 0) AS prediction
    FROM usable_ratings JOIN means m USING (movieid), movie_stats c
    GROUP BY userid, c.movieid
    HAVING NOT bool_or(c.movieid = m.movieid)
)
SELECT userid,
       (row_number() OVER (PARTITION BY userid ORDER BY round(prediction, 9) DESC, movieid))::INT
           AS position,
       movieid, prediction
FROM predicted
WHERE round(prediction, 9) > 3.9e0
QUALIFY position <= 10
