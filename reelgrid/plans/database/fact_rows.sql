-- The rows of the three fact tables under common columns.
SELECT table_name, userid, movieid, tagid, genreid, rating, ts
FROM (
    SELECT 'ratings' AS table_name, * FROM ratings
    UNION ALL BY NAME SELECT 'tags' AS table_name, * FROM tags
    UNION ALL BY NAME SELECT 'hasagenre' AS table_name, * FROM hasagenre
)
