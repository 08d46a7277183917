-- uses: movie_stats
SELECT title, average FROM movie_stats
