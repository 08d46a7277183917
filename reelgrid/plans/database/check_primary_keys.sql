-- uses: fact_rows
SELECT table_name, userid, movieid, tagid, genreid, count(*) AS copies
FROM fact_rows
WHERE list_count([userid, movieid, tagid, genreid]) = if(table_name = 'tags', 3, 2)
GROUP BY ALL
HAVING count(*) > 1
