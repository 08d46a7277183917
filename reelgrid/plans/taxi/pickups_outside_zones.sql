-- uses: valid_pickups, zone_pickups
SELECT trip_id, x, y FROM valid_pickups ANTI JOIN zone_pickups USING (trip_id)
