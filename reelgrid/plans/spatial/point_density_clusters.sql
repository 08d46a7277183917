-- uses: point_distances, valid_points
WITH RECURSIVE near AS (SELECT left_id, right_id FROM point_distances WHERE distance <= 0.05e0),
core AS (SELECT left_id AS point_id FROM near GROUP BY left_id HAVING count(*) >= 5),
steps AS (FROM near SEMI JOIN core ON left_id = point_id),
-- Only a core point without a smaller core neighbour can be the least of its cluster.
reached AS (
    SELECT right_id AS point_id, right_id AS origin
    FROM steps
    GROUP BY right_id
    HAVING min(left_id) = right_id
    UNION
    SELECT right_id, origin FROM reached JOIN steps ON left_id = point_id
)
SELECT point_id,
       CASE WHEN point_id IN (FROM core) THEN 'core'
            WHEN min(origin) IS NOT NULL THEN 'border'
            ELSE 'noise' END AS kind,
       min(origin) AS cluster_id
FROM valid_points LEFT JOIN reached USING (point_id)
GROUP BY point_id
