-- uses: rating_pairs
WITH vectors AS (
    SELECT userid, movieid, rating, sqrt(sum(rating * rating) OVER (PARTITION BY movieid)) AS norm
    FROM rating_pairs
    QUALIFY count(*) OVER (PARTITION BY movieid) >= 10 AND norm > 0
),
compared AS (
    SELECT a.movieid, b.movieid AS neighbour_id, count(*) AS shared_raters,
           sum(a.rating * b.rating) / (max(a.norm) * max(b.norm)) AS cosine
    FROM vectors a JOIN vectors b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT movieid,
       (row_number() OVER (PARTITION BY movieid ORDER BY round(cosine, 9) DESC, neighbour_id))::INT
           AS position,
       neighbour_id, shared_raters, cosine
FROM compared
QUALIFY position <= 10
