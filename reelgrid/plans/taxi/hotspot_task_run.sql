-- uses: hot_cells, hot_zones
SELECT 0 AS task_no, 'hotzoneanalysis' AS task_name, position AS line_no,
       '"' || replace(replace(rectangle, '\', '\\'), '"', '\"') || '",' || noofpoints AS line
FROM hot_zones
UNION ALL
SELECT 1, 'hotcellanalysis', position, concat_ws(',', x, y, z) FROM hot_cells
