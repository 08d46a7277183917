-- uses: both_layouts
SELECT layout, userid, movieid, rating FROM both_layouts
