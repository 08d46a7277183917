-- uses: logged_ratings
SELECT seq, userid, movieid, rating, ts FROM logged_ratings
