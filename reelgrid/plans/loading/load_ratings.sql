-- uses: logged_ratings
SELECT userid, movieid, rating, ts FROM logged_ratings
