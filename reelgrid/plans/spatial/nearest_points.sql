-- uses: point_distances
SELECT point_id, generate_subscripts(nearest, 1)::INT AS position,
       unnest(nearest).right_id AS neighbour_id, unnest(nearest).distance AS distance
FROM (
    SELECT left_id AS point_id, min(struct_pack(distance, right_id), 5) AS nearest
    FROM point_distances
    WHERE left_id <> right_id
    GROUP BY left_id
)
