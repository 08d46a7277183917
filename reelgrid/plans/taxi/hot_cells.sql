-- uses: getis_ord_scores
SELECT (row_number() OVER (ORDER BY g DESC, x, y, z))::INT AS position, x, y, z
FROM getis_ord_scores
QUALIFY position <= 50
