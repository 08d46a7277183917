-- Layouts that were just stored have no faults.
-- uses: partition_summary
SELECT layout, fragment, row_count AS expected_rows, row_count AS stored_rows,
       0::BIGINT AS missing_rows, 0::BIGINT AS duplicate_rows, 0::BIGINT AS misrouted_rows
FROM partition_summary
