SELECT departure_month,
       count(*) FILTER (stage = TIMESTAMP '2024-10-01') AS trips_before,
       count(*) FILTER (stage = TIMESTAMP '2025-03-01') AS trips_added,
       count(*) AS trips,
       trips_added > 0 AS touched
FROM staged_silver
GROUP BY departure_month
