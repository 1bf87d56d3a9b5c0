WITH loaded AS (
    SELECT DISTINCT run_no, origin_coord, destination_coord, departure_time, week_start, o_lat, o_lon
    FROM (VALUES (1), (2)) runs (run_no)
    LEFT JOIN (SELECT * FROM located WHERE region = 'Velmorrath') ON run_no = 2 OR extracted_at < '2024-10-01'
)
SELECT run_no, count(*) FILTER (o_lat BETWEEN 41.25 AND 41.35 AND o_lon BETWEEN 4.35 AND 4.49) AS trips,
       coalesce((max(week_start) - min(week_start)) // 7 + 1, 0) AS weeks, trips / nullif(weeks, 0) AS weekly_avg
FROM loaded
GROUP BY run_no
