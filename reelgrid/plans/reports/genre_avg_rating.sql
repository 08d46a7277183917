-- uses: genre_links, usable_ratings
SELECT genre_name AS name, avg(rating) AS rating
FROM genre_links JOIN usable_ratings USING (movieid)
GROUP BY genre_name
