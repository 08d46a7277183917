-- uses: movie_stats
SELECT * FROM movie_stats WHERE countofratings >= 10
