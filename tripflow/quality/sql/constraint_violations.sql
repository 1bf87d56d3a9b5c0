SELECT *, violations = 0 AS passed
FROM (
    SELECT 'log_id_unique' AS rule, count(*) AS checked_rows, count(*) - count(DISTINCT log_id) AS violations
    FROM log_events
    UNION ALL
    SELECT 'log_not_null', count(*),
           count(*) FILTER (log_id IS NULL OR table_name IS NULL OR execution_start IS NULL)
    FROM log_events
    UNION ALL
    SELECT 'log_status', count(*), count(*) FILTER (status NOT IN ('processing', 'success', 'fail'))
    FROM log_events
    UNION ALL
    SELECT 'silver_time_type', count(*), count(datetime) - count(departure_time) FROM judged
    UNION ALL
    SELECT 'weekly_key_not_null', count(*), count(*) FILTER (region IS NULL OR datetime IS NULL) FROM raw_trips
    UNION ALL
    SELECT 'silver_key_unique', count(*), count(*) - count(DISTINCT similarity_key) FROM usable
    UNION ALL
    SELECT 'dimension_key_not_null', count(*), count(*) - count(region) FROM raw_trips WHERE feed = 'cell_phone'
)
