SELECT feed, extracted_at, count(*) AS total_rows,
       count(*) FILTER ((region || origin_coord || destination_coord || datetime) IS NULL) AS missing_rows,
       count(datetime) - count(departure_time) AS bad_time_rows,
       count(*) FILTER (origin_coord IS NOT NULL AND NOT o_on_map
                        OR destination_coord IS NOT NULL AND NOT d_on_map) AS bad_point_rows,
       count(*) FILTER (departure_time > extracted_at) AS future_rows,
       count(*) FILTER (is_located) AS located_rows,
       10 * located_rows >= 9 * total_rows AS passed
FROM judged
GROUP BY feed, extracted_at
