SELECT run_id, count(*) AS step_count, count(*) FILTER (status = 'fail') AS failed_steps,
       count(*) FILTER (status IS NULL OR status NOT IN ('success', 'fail')) AS open_steps,
       CASE WHEN failed_steps > 0 THEN 'failed' WHEN open_steps > 0 THEN 'incomplete' ELSE 'success' END
           AS outcome,
       min(execution_start) AS started_at, max(execution_end) AS ended_at,
       coalesce(sum(records_inserted) FILTER (status = 'success'), 0)::BIGINT AS records,
       first(log_id ORDER BY micros DESC, log_id) FILTER (micros IS NOT NULL) AS slowest_log_id
FROM steps
GROUP BY run_id
