-- uses: usable_ratings, user_ratings
SELECT movieid, movieid IN (SELECT movieid FROM user_ratings) AS seen, avg(rating) AS average
FROM usable_ratings
GROUP BY movieid
