SELECT CASE grouping(country, region, departure_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, region, departure_month, count(*) AS trips, count(DISTINCT trip_date) AS active_days,
       count(DISTINCT datasource) AS datasources
FROM silver JOIN countries USING (region)
GROUP BY ROLLUP (country, region, departure_month)
HAVING trips > 0
