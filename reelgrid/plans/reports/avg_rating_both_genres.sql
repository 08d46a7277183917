-- uses: genre_links, usable_ratings
SELECT avg(rating) AS average
FROM usable_ratings
SEMI JOIN (FROM genre_links WHERE genre_name = 'Comedy') USING (movieid)
SEMI JOIN (FROM genre_links WHERE genre_name = 'Romance') USING (movieid)
