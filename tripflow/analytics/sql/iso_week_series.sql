WITH counts AS (SELECT region, week_start, count(*) AS n FROM silver GROUP BY ALL),
weeks AS (
    SELECT region, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM counts
    GROUP BY region
),
series AS (SELECT *, coalesce(n, 0) AS total_trips FROM weeks LEFT JOIN counts USING (region, week_start))
SELECT region, week_start, isoyear(week_start)::INT AS iso_year, week(week_start)::INT AS week_number, total_trips,
       (total_trips - lag(total_trips) OVER in_order) / nullif(lag(total_trips) OVER in_order, 0) AS growth,
       avg(total_trips) OVER (in_order ROWS 3 PRECEDING) AS moving_avg
FROM series
WINDOW in_order AS (PARTITION BY region ORDER BY week_start)
