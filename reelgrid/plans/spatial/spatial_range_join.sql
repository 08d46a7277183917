-- uses: valid_points, valid_rectangles
SELECT rect_id, point_id
FROM valid_rectangles JOIN valid_points ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
