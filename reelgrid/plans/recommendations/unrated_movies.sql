-- uses: user_ratings
SELECT movieid, title FROM movies ANTI JOIN user_ratings USING (movieid)
