-- The number and mean of the ratings of each listed movie.
-- uses: usable_ratings
SELECT movieid, title, count(*) AS countofratings, avg(rating) AS average
FROM movies JOIN usable_ratings USING (movieid)
GROUP BY movieid, title
