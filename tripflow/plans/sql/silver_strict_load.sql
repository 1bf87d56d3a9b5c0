WITH checked AS (
    SELECT feed, count(*) FILTER (datetime IS NOT NULL AND departure_time IS NULL) AS bad_times
    FROM (VALUES ('cell_phone'), ('car_navigation'), ('app_usage')) AS feeds (feed)
    LEFT JOIN judged USING (feed)
    GROUP BY feed
),
suppliers AS (
    SELECT arg_min(feed, feed_rank) AS supplier
    FROM usable JOIN checked USING (feed)
    WHERE bad_times = 0
    GROUP BY similarity_key
)
SELECT 'Step: bronze.' || feed || '_data' AS source_file,
       if(bad_times = 0, 'success', 'fail') AS status,
       (SELECT count(*) FROM suppliers WHERE supplier = feed) AS records_inserted,
       bad_times,
       'ValueError: ' || nullif(bad_times, 0) || ' rows have an unreadable time' AS error_message
FROM checked
