-- uses: movie_similarity, user_ratings
SELECT notseen AS movieid, sum(sim * rating) / nullif(sum(sim), 0) AS prediction
FROM movie_similarity JOIN user_ratings ON seen = user_ratings.movieid
GROUP BY notseen
