-- uses: logged_ratings, usable_ratings
SELECT userid, movieid, rating, ts
FROM (
    SELECT userid, movieid, rating::DOUBLE AS rating, ts, NULL AS seq FROM usable_ratings
    UNION ALL
    SELECT userid, movieid, rating, ts, seq FROM logged_ratings WHERE rating BETWEEN 0 AND 5
)
QUALIFY row_number() OVER (
    PARTITION BY userid, movieid ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST, rating DESC) = 1
