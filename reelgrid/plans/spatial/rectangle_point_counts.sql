-- uses: spatial_range_join, valid_rectangles
SELECT rect_id, count(point_id) AS point_count,
       count(point_id) / nullif((xmax - xmin) * (ymax - ymin), 0) AS density
FROM valid_rectangles LEFT JOIN spatial_range_join USING (rect_id)
GROUP BY rect_id, xmin, ymin, xmax, ymax
