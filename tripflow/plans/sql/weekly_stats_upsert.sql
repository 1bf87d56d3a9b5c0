SELECT region, week_number, year, count(*) / 7 AS avg_trips_daily, count(*) AS total_trips,
       min(stage) AS inserted_at, TIMESTAMP '2025-03-01' AS last_updated, 'gold' AS layer
FROM staged_silver
GROUP BY region, week_number, year
