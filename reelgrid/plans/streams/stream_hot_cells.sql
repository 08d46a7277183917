-- uses: getis_ord_scores, hot_cells
SELECT position, x, y, z, pickups, g FROM hot_cells JOIN getis_ord_scores USING (x, y, z)
