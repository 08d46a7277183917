-- uses: first_user, usable_ratings
SELECT movieid, rating FROM usable_ratings JOIN first_user USING (userid)
