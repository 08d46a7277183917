-- uses: valid_boxes
SELECT source AS table_name, rectangle, xmin, ymin, xmax, ymax FROM valid_boxes
