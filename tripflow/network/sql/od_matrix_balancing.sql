WITH RECURSIVE observed AS (
    SELECT region, o5, d5, count(*) FILTER (feed = 'car_navigation') AS observed_trips,
           sum(count(*)) OVER (PARTITION BY region, o5) AS departures,
           sum(count(*)) OVER (PARTITION BY region, d5) AS arrivals
    FROM located
    GROUP BY region, o5, d5
),
scaled AS (
    SELECT *, 0 AS step, observed_trips::DOUBLE AS trips FROM observed WHERE observed_trips > 0
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        trips * if(step % 2 = 0, departures, arrivals)
            / sum(trips) OVER (PARTITION BY region, if(step % 2 = 0, o5, d5)) AS trips
    )
    FROM scaled
    WHERE step < 20
)
SELECT region, o5 AS origin_cell, d5 AS destination_cell, observed_trips, trips AS balanced_trips
FROM scaled
WHERE step = 20
