-- uses: logged_ratings
SELECT seq, greatest(ceil(rating) - 1, 0)::INT AS fragment, userid, movieid, rating, ts
FROM logged_ratings
WHERE rating BETWEEN 0 AND 5
