-- The 27 steps from a cell to the cells of its block.
SELECT * FROM range(-1, 2) a(dx), range(-1, 2) b(dy), range(-1, 2) c(dz)
