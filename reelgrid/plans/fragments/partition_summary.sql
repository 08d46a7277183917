-- uses: both_layouts, logged_ratings
SELECT layout, fragment::INT AS fragment,
       CASE layout WHEN 'range' THEN fragment + 0e0 END AS min_rating,
       CASE layout WHEN 'range' THEN fragment + 1e0 END AS max_rating,
       count(seq) AS row_count,
       CASE layout WHEN 'round_robin' THEN (SELECT count(*) % 5 FROM logged_ratings)::INT END
           AS next_insert
FROM (FROM unnest(['range', 'round_robin']) k(layout), range(5) n(fragment))
LEFT JOIN both_layouts USING (layout, fragment)
GROUP BY layout, fragment
