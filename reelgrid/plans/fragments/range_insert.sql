-- uses: both_layouts
SELECT seq, fragment, userid, movieid, rating, CASE WHEN batch_no = 0 THEN ts END AS ts
FROM both_layouts
WHERE layout = 'range'
