SELECT region, place_id, country, taken_from, count(*) AS bronze_rows
FROM raw_trips JOIN countries USING (region)
GROUP BY ALL
