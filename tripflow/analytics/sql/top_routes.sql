WITH hours AS (
    SELECT region, least(o6, d6) AS cell_a, greatest(o6, d6) AS cell_b, hour_of_day, count(*) AS n
    FROM journeys
    WHERE o6 <> d6
    GROUP BY ALL
),
routes AS (
    SELECT region, cell_a, cell_b, sum(n)::BIGINT AS trips,
           first(hour_of_day ORDER BY n DESC, hour_of_day) AS peak_hour
    FROM hours
    GROUP BY ALL
)
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY trips DESC, cell_a, cell_b))::INT AS position,
       cell_a, cell_b, trips, peak_hour, trips / sum(trips) OVER (PARTITION BY region) AS share
FROM routes
QUALIFY position <= 10
