-- uses: valid_pickups
SELECT pickup_time, x, y FROM valid_pickups
