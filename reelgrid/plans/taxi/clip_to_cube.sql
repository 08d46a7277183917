-- uses: assign_cells
SELECT trip_id, x, y, z FROM assign_cells WHERE in_cube
