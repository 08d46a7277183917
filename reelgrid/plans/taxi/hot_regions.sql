-- uses: block_steps, significant_cells
WITH RECURSIVE hot AS (SELECT *, row_number() OVER (ORDER BY x, y, z) AS id FROM significant_cells),
touching AS (
    SELECT a.id, b.id AS other
    FROM (FROM hot, block_steps) a JOIN hot b ON b.x = a.x + dx AND b.y = a.y + dy AND b.z = a.z + dz
),
-- Only a cell that touches no earlier one can be the first of its region.
reached AS (
    SELECT id, id AS origin FROM touching GROUP BY id HAVING min(other) = id
    UNION
    SELECT other, origin FROM reached JOIN touching USING (id)
)
SELECT arg_min(x, id) AS x, arg_min(y, id) AS y, arg_min(z, id) AS z, count(*) AS cells,
       sum(pickups)::BIGINT AS pickups, min(z) AS first_day, max(z) AS last_day, max(g) AS max_g
FROM hot JOIN (SELECT id, min(origin) AS region FROM reached GROUP BY id) USING (id)
GROUP BY region
