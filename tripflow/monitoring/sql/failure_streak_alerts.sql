WITH numbered AS (
    SELECT *, lead(execution_start) OVER load AS next_start, row_number() OVER load AS n,
           row_number() OVER (PARTITION BY table_name, source_file, status ORDER BY execution_start, log_id) AS m
    FROM steps
    WHERE status IN ('success', 'fail')
    WINDOW load AS (PARTITION BY table_name, source_file ORDER BY execution_start, log_id)
)
SELECT first(log_id ORDER BY n) AS first_log_id, table_name, source_file, count(*) AS failures,
       min(execution_start) AS first_failed_at, max(execution_start) AS last_failed_at,
       last(error_message ORDER BY n) AS last_error, last(next_start ORDER BY n) AS recovered_at
FROM numbered
WHERE status = 'fail'
GROUP BY table_name, source_file, n - m
HAVING failures >= 3
