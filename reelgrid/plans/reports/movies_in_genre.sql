-- uses: genre_links
SELECT movieid, title FROM genre_links JOIN movies USING (movieid) WHERE genre_name = 'Comedy'
