-- Every stored row of the two layouts.
-- uses: logged_ratings, range_partition, round_robin_partition
SELECT layout, fragment, l.*
FROM (
    SELECT 'range' AS layout, seq, fragment FROM range_partition
    UNION ALL SELECT 'round_robin', seq, fragment FROM round_robin_partition
)
JOIN logged_ratings l USING (seq)
