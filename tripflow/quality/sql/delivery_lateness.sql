WITH lags AS (
    SELECT feed, date_trunc('month', extracted_at)::DATE AS load_month,
           date_diff('second', departure_time, date_trunc('second', extracted_at)) AS lag
    FROM judged
    WHERE departure_time IS NOT NULL
)
SELECT feed, load_month, count(*) AS trips,
       list(lag ORDER BY lag)[(trips + 1) // 2] AS median_lag_s,
       list(lag ORDER BY lag)[(95 * trips + 99) // 100] AS p95_lag_s,
       max(lag) AS max_lag_s,
       count(*) FILTER (lag > 7 * 86400) AS late_trips,
       count(*) FILTER (lag < 0) AS future_trips
FROM lags
GROUP BY feed, load_month
