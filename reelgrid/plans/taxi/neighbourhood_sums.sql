-- uses: getis_ord_standard
SELECT * EXCLUDE (g) FROM getis_ord_standard WHERE pickups > 0
