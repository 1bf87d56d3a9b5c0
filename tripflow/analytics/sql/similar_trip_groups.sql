SELECT region, o6 AS origin_cell, d6 AS destination_cell, hour_of_day, count(*) AS trips,
       count(DISTINCT trip_date) AS active_days, avg(o_lon) AS origin_lon, avg(o_lat) AS origin_lat,
       avg(d_lon) AS destination_lon, avg(d_lat) AS destination_lat
FROM journeys
GROUP BY ALL
