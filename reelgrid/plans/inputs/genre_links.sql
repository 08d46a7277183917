-- Each link between a movie and a known genre, once.
SELECT DISTINCT movieid, genreid, genre_name
FROM hasagenre JOIN genres USING (genreid)
WHERE movieid IS NOT NULL
