-- uses: valid_boxes
SELECT id AS rect_id, * EXCLUDE (source, id) FROM valid_boxes WHERE source = 'rectangles'
