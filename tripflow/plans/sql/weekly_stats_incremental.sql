SELECT region, week_number, year,
       nullif(count(*) FILTER (stage = TIMESTAMP '2024-10-01'), 0) AS previous_trips,
       count(*) AS total_trips,
       count(*) / 7 AS avg_trips_daily,
       CASE WHEN previous_trips IS NULL THEN 'inserted'
            WHEN total_trips > previous_trips THEN 'updated' ELSE 'untouched' END AS action,
       max(stage) AS last_updated
FROM staged_silver
GROUP BY region, week_number, year
