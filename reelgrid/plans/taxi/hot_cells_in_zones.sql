-- uses: significant_cells, valid_zones
SELECT zone_id, count(*) AS hot_cells, sum(pickups)::BIGINT AS pickups, max(g) AS max_g
FROM significant_cells
JOIN valid_zones
  ON (x + 0.5e0) * 0.01e0 BETWEEN xmin AND xmax AND (y + 0.5e0) * 0.01e0 BETWEEN ymin AND ymax
GROUP BY zone_id
