WITH partnered AS (
    SELECT a.row_id, count(*) AS n
    FROM journeys a JOIN journeys b ON a.region = b.region AND a.feed = b.feed AND a.row_id <> b.row_id
     AND b.departure_time >= a.departure_time - INTERVAL 600 SECOND
     AND b.departure_time <= a.departure_time + INTERVAL 600 SECOND
    WHERE DISTANCE(a.o_lon, a.o_lat, b.o_lon, b.o_lat) <= 0.5
      AND DISTANCE(a.d_lon, a.d_lat, b.d_lon, b.d_lat) <= 0.5
    GROUP BY a.row_id
)
SELECT region, hour_of_day, count(*) AS trips, count(n) AS poolable_trips,
       coalesce(sum(n), 0)::BIGINT AS partners, poolable_trips / trips AS poolable_share
FROM journeys LEFT JOIN partnered USING (row_id)
GROUP BY region, hour_of_day
