-- uses: rating_pairs
WITH training AS (
    SELECT *, avg(rating) OVER (PARTITION BY movieid) AS average FROM rating_pairs WHERE NOT held_out
),
errors AS (
    SELECT sum((1 - abs(m.average - t.average) / 5) * t.rating)
               / nullif(sum(1 - abs(m.average - t.average) / 5), 0) - h.rating AS miss
    FROM rating_pairs h
    LEFT JOIN (SELECT DISTINCT movieid, average FROM training) m ON m.movieid = h.movieid
    LEFT JOIN training t ON t.userid = h.userid
    WHERE h.held_out
    GROUP BY h.userid, h.rating
)
SELECT count(*) AS held_out, count(miss) AS predicted,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors
