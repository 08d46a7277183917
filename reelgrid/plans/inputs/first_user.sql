-- The user that jobs for one user take by default.
SELECT min(userid) AS userid FROM users
