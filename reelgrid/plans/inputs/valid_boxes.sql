-- uses: numbers_in_text
SELECT source, id, text AS rectangle,
       least(n[1], n[3]) AS xmin, least(n[2], n[4]) AS ymin,
       greatest(n[1], n[3]) AS xmax, greatest(n[2], n[4]) AS ymax
FROM numbers_in_text
WHERE source IN ('rectangles', 'zones') AND list_count(n[1:4]) = 4
