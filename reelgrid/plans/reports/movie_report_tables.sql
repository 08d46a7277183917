-- uses: avg_rating_both_genres, avg_rating_genre_except, avg_rating_in_genre
-- uses: frequently_rated_movies, genre_avg_rating, genre_movie_counts
-- uses: movie_avg_rating, movies_in_genre, user_ratings
SELECT 'query1' AS report, name AS label, NULL::BIGINT AS movieid, moviecount::DOUBLE AS figure
FROM genre_movie_counts
UNION ALL SELECT 'query2', name, NULL, rating FROM genre_avg_rating
UNION ALL SELECT 'query3', title, NULL, countofratings FROM frequently_rated_movies
UNION ALL SELECT 'query4', title, movieid, NULL FROM movies_in_genre
UNION ALL SELECT 'query5', title, NULL, average FROM movie_avg_rating
UNION ALL SELECT 'query6', NULL, NULL, average FROM avg_rating_in_genre
UNION ALL SELECT 'query7', NULL, NULL, average FROM avg_rating_both_genres
UNION ALL SELECT 'query8', NULL, NULL, average FROM avg_rating_genre_except
UNION ALL SELECT 'query9', NULL, movieid, rating FROM user_ratings
