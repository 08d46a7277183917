-- uses: genre_links
SELECT genre_name AS name, count(*) AS moviecount
FROM genre_links JOIN movies USING (movieid)
GROUP BY genreid, genre_name
