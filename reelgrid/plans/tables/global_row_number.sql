SELECT seq, row_number() OVER (ORDER BY batch_no, seq) AS row_no FROM rating_log
