-- uses: first_user, usable_ratings, user_ratings
WITH RECURSIVE favourites AS (SELECT DISTINCT userid, movieid FROM usable_ratings WHERE rating >= 4),
edges AS (
    SELECT *, count(*) OVER (PARTITION BY is_movie, id) AS degree
    FROM (
        SELECT false AS is_movie, userid AS id, movieid AS neighbour FROM favourites
        UNION ALL SELECT true, movieid, userid FROM favourites
    )
),
walk AS (
    SELECT 0 AS step, false AS is_movie, userid AS id, 1e0 AS mass FROM first_user
    UNION ALL
    SELECT step + 1, is_movie, id, sum(mass)
    FROM (
        SELECT step, NOT is_movie AS is_movie, neighbour AS id, 0.85e0 * mass / degree AS mass
        FROM walk JOIN edges USING (is_movie, id)
        UNION ALL
        SELECT DISTINCT step, false, userid, 0.15e0 FROM walk, first_user
    )
    WHERE step < 10
    GROUP BY step, is_movie, id
)
SELECT id AS movieid, mass AS score
FROM walk
WHERE step = 10 AND is_movie AND mass > 0 AND id NOT IN (SELECT movieid FROM user_ratings)
