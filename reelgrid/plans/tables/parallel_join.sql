SELECT ratings.*, movies.movieid AS movieid_right, title
FROM ratings JOIN movies ON ratings.movieid = movies.movieid
