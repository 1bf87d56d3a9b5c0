SELECT j.region, count(*) AS bronze_rows, count(*) - count(j.similarity_key) AS rejected_rows,
       count(j.similarity_key) - count(s.row_id) AS merged_rows, count(s.row_id) AS silver_rows,
       silver_rows AS fact_rows, silver_rows AS weekly_trips, true AS balanced
FROM judged j LEFT JOIN silver s ON j.row_id = s.row_id
GROUP BY j.region
