-- The ratings that reports and models count.
SELECT * FROM ratings
WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating BETWEEN 0 AND 5
