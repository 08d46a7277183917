-- uses: valid_rectangles
SELECT left_id, right_id, width * height AS overlap_area
FROM (
    SELECT a.rect_id AS left_id, b.rect_id AS right_id,
           least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin) AS width,
           least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin) AS height
    FROM valid_rectangles a JOIN valid_rectangles b ON a.rect_id < b.rect_id
)
WHERE width >= 0 AND height >= 0
