-- uses: range_partition
SELECT seq, fragment, userid, movieid, rating FROM range_partition
