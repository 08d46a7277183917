-- uses: fact_rows
SELECT table_name, rule_name, userid, movieid, tagid, genreid, rating, ts
FROM fact_rows, unnest([
    CASE WHEN userid IS NULL AND table_name <> 'hasagenre' THEN 'userid_null' END,
    CASE WHEN movieid IS NULL THEN 'movieid_null' END,
    CASE WHEN tagid IS NULL AND table_name = 'tags' THEN 'tagid_null' END,
    CASE WHEN genreid IS NULL AND table_name = 'hasagenre' THEN 'genreid_null' END,
    CASE WHEN rating IS NULL AND table_name = 'ratings' THEN 'rating_null' END,
    CASE WHEN ts IS NULL AND table_name <> 'hasagenre' THEN 'ts_null' END,
    CASE WHEN rating NOT BETWEEN 0 AND 5 THEN 'rating_range' END
]) AS broken(rule_name)
WHERE rule_name IS NOT NULL
