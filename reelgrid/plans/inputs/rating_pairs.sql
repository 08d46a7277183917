-- One row per user and movie, and whether it is the latest of a user with at least five.
-- uses: usable_ratings
SELECT *,
       count(*) OVER (PARTITION BY userid) >= 5
           AND row_number() OVER (PARTITION BY userid ORDER BY ts DESC NULLS LAST, movieid DESC) = 1
           AS held_out
FROM (SELECT userid, movieid, avg(rating) AS rating, max(ts) AS ts FROM usable_ratings GROUP BY ALL)
