-- uses: movie_stats
SELECT title, countofratings FROM movie_stats WHERE countofratings >= 10
