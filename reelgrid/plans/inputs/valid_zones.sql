-- uses: valid_boxes
SELECT id AS zone_id, * EXCLUDE (source, id) FROM valid_boxes WHERE source = 'zones'
