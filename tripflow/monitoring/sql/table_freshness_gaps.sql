WITH refreshes AS (
    SELECT DISTINCT table_name, execution_end AS refreshed_at
    FROM steps
    WHERE status = 'success' AND execution_end IS NOT NULL
),
gaps AS (
    SELECT *, lead(refreshed_at) OVER (PARTITION BY table_name ORDER BY refreshed_at) AS next_refresh_at,
           coalesce(next_refresh_at, (SELECT max(execution_start) FROM steps)) AS until
    FROM refreshes
)
SELECT table_name, refreshed_at, next_refresh_at,
       date_diff('microsecond', refreshed_at, until) // 1000000 AS gap_s
FROM gaps
WHERE until > refreshed_at + INTERVAL 24 HOUR
