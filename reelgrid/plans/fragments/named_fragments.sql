-- Every stored row under its fragment's name, as lookups return it.
-- uses: both_layouts
SELECT if(layout = 'range', 'RangeRatingsPart', 'RoundRobinRatingsPart') || fragment
           AS partition_name,
       userid, movieid, rating
FROM both_layouts
