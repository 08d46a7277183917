-- uses: genre_links, usable_ratings
SELECT avg(rating) AS average
FROM genre_links JOIN usable_ratings USING (movieid)
WHERE genre_name = 'Comedy'
