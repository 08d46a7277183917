-- uses: genre_links, usable_ratings
WITH names AS (SELECT DISTINCT genre_name FROM genres),
labelled AS (
    SELECT rating, labels
    FROM usable_ratings
    JOIN (SELECT movieid, list(genre_name) AS labels FROM genre_links GROUP BY ALL) USING (movieid)
)
SELECT a.genre_name AS first_genre, b.genre_name AS second_genre,
       count(rating) FILTER (list_contains(labels, b.genre_name)) AS both_ratings,
       avg(rating) FILTER (list_contains(labels, b.genre_name)) AS both_average,
       count(rating) FILTER (NOT list_contains(labels, b.genre_name)) AS only_ratings,
       avg(rating) FILTER (NOT list_contains(labels, b.genre_name)) AS only_average
FROM names a
LEFT JOIN labelled ON list_contains(labels, a.genre_name)
JOIN names b ON a.genre_name <> b.genre_name
GROUP BY a.genre_name, b.genre_name
