WITH compared AS (
    SELECT *, median(micros) OVER recent AS baseline, count(*) OVER recent AS predecessors
    FROM steps
    WHERE status = 'success' AND micros >= 0
    WINDOW recent AS (
        PARTITION BY table_name ORDER BY execution_start, log_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
)
SELECT log_id, table_name, execution_start, micros / 1e6 AS duration_s, baseline / 1e6 AS baseline_s
FROM compared
WHERE predecessors >= 5 AND micros > 3 * baseline
