-- uses: point_distances
SELECT left_id, right_id FROM point_distances WHERE distance <= 0.1e0
