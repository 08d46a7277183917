-- uses: range_partition
SELECT seq, (rating > 5e0 / 3)::INT + (rating > 10e0 / 3)::INT AS fragment,
       userid, movieid, rating, ts
FROM range_partition
