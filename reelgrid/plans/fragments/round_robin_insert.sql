-- uses: logged_ratings
SELECT seq, ((row_number() OVER (ORDER BY batch_no <> 0, batch_no, seq) - 1) % 5)::INT AS fragment,
       userid, movieid, rating
FROM logged_ratings
WHERE batch_no = 0 OR rating BETWEEN 0 AND 5
