WITH counts AS (SELECT region, (isodow(trip_date) - 1) * 24 + hour_of_day AS slot, count(*) AS n
                FROM journeys GROUP BY ALL),
slots AS (SELECT region, unnest(range(168)) AS slot FROM counts GROUP BY region),
grid AS (SELECT region, slot, coalesce(n, 0) AS trips FROM slots LEFT JOIN counts USING (region, slot))
SELECT region, (slot // 24 + 1)::INT AS iso_weekday, (slot % 24)::INT AS hour_of_day, trips,
       trips / sum(trips) OVER (PARTITION BY region) AS share,
       share / nullif(sum(trips) OVER (PARTITION BY slot) / sum(trips) OVER (), 0) AS lift
FROM grid
