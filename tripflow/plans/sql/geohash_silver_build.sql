SELECT region, o6 AS origin_cell, d6 AS destination_cell, date_trunc('hour', departure_time) AS departure_hour,
       row_id, departure_time, datasource, count(*) OVER alike AS merged_rows
FROM located
WINDOW alike AS (PARTITION BY region, o6, d6, trip_date, hour_of_day)
QUALIFY row_number() OVER (alike ORDER BY feed_rank, extracted_at, row_id) = 1
