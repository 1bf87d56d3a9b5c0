WITH flows AS (
    SELECT region, if(isodow(trip_date) > 5, 'weekend', 'weekday') AS day_type, o5 AS origin_cell,
           d5 AS destination_cell, count(*) AS trips
    FROM journeys
    GROUP BY ALL
)
SELECT f.*, f.trips / sum(f.trips) OVER (PARTITION BY f.region, f.day_type, f.origin_cell) AS origin_share,
       coalesce(back.trips, 0) AS return_trips
FROM flows f
LEFT JOIN flows back ON f.region = back.region AND f.day_type = back.day_type
    AND f.origin_cell = back.destination_cell AND f.destination_cell = back.origin_cell
