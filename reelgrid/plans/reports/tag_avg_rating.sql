-- uses: usable_ratings
SELECT tagid, tag_text, count(DISTINCT movieid) AS moviecount,
       count(rating) AS countofratings, avg(rating) AS average
FROM taginfo
JOIN (SELECT DISTINCT tagid, movieid FROM tags WHERE movieid IS NOT NULL) USING (tagid)
LEFT JOIN usable_ratings USING (movieid)
GROUP BY tagid, tag_text
