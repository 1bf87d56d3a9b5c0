WITH counts AS (SELECT region, trip_date, count(*) AS n FROM journeys GROUP BY ALL),
days AS (
    SELECT region, unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date
    FROM counts
    GROUP BY region
),
compared AS (
    SELECT region, trip_date, coalesce(n, 0) AS trips,
           list(coalesce(n, 0)) OVER (
               PARTITION BY region, isodow(trip_date) ORDER BY trip_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
           ) AS earlier,
           list_median(earlier) AS expected
    FROM days LEFT JOIN counts USING (region, trip_date)
)
SELECT region, trip_date, trips, expected,
       list_median(list_transform(earlier, lambda n: abs(n - expected))) AS spread,
       if(trips > expected, 'high', 'low') AS direction
FROM compared
WHERE len(earlier) = 8 AND abs(trips - expected) > 5 * greatest(spread, 1)
