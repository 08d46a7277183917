-- uses: cell_moments, neighbourhood_sums
SELECT x, y, z, s.pickups, block_pickups, block_cells - 1 AS neighbours,
       (block_pickups - mean * neighbours)
           / nullif(sd * sqrt((cube_cells - neighbours) * neighbours / (cube_cells - 1)), 0) AS g
FROM neighbourhood_sums s, cell_moments
