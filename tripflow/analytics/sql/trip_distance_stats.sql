SELECT region, count(*) AS trips, count(*) FILTER (km < 2) AS short_trips,
       count(*) FILTER (km > 50) AS long_trips, sum(km) AS total_km, avg(km) AS mean_km,
       list(km ORDER BY km)[(trips + 1) // 2] AS median_km, list(km ORDER BY km)[(9 * trips + 9) // 10] AS p90_km
FROM journeys
GROUP BY region
