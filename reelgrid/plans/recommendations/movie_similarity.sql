-- uses: seen_movie_averages, unseen_movie_averages
SELECT s.movieid AS seen, u.movieid AS notseen, 1 - abs(s.average - u.average) / 5 AS sim
FROM seen_movie_averages s, unseen_movie_averages u
