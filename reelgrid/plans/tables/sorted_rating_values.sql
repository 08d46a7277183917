-- The order among equal ratings is open, so a position determines only the rating.
SELECT row_number() OVER (ORDER BY rating NULLS LAST) AS position, rating FROM ratings
