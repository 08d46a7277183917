-- uses: block_steps, cell_counts, cell_moments
WITH blocks AS (
    SELECT cx::INT AS x, cy::INT AS y, cz::INT AS z,
           coalesce(sum(pickups) FILTER (dx = 0 AND dy = 0 AND dz = 0), 0)::BIGINT AS pickups,
           coalesce(sum(pickups), 0)::BIGINT AS block_pickups,
           count(*)::INT AS block_cells
    FROM (FROM range(-7450, -7369) a(cx), range(4050, 4091) b(cy), range(1, 32) c(cz), block_steps)
    LEFT JOIN cell_counts n ON n.x = cx + dx AND n.y = cy + dy AND n.z = cz + dz
    WHERE cx + dx BETWEEN -7450 AND -7370 AND cy + dy BETWEEN 4050 AND 4090
      AND cz + dz BETWEEN 1 AND 31
    GROUP BY cx, cy, cz
)
SELECT blocks.*,
       (block_pickups - mean * block_cells)
           / nullif(sd * sqrt((cube_cells - block_cells) * block_cells / (cube_cells - 1)), 0) AS g
FROM blocks, cell_moments
