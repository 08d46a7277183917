-- uses: logged_ratings
SELECT movieid, count(*) AS raters, avg(rating) AS average
FROM (
    SELECT movieid, rating
    FROM logged_ratings
    WHERE rating BETWEEN 0 AND 5
    QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY ts DESC, seq DESC) = 1
)
GROUP BY movieid
