-- Every pickup with every zone that holds it.
-- uses: valid_pickups, valid_zones
SELECT *
FROM valid_zones JOIN valid_pickups ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
