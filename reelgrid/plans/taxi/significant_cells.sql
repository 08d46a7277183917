-- The cells that count as hot.
-- uses: getis_ord_scores
SELECT x, y, z, pickups, g FROM getis_ord_scores WHERE g >= 1.96e0
