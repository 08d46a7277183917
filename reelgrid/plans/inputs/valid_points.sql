-- uses: numbers_in_text
SELECT id AS point_id, n[1] AS x, n[2] AS y
FROM numbers_in_text
WHERE source = 'points' AND list_count(n[1:2]) = 2
