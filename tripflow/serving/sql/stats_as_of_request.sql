SELECT request_id,
       count(DISTINCT similarity_key) FILTER (extracted_at <= requested_at) AS known_trips,
       count(DISTINCT similarity_key) AS final_trips,
       known_trips / nullif(final_trips, 0) AS completeness
FROM stats_requests r
LEFT JOIN usable u ON r.region = u.region AND r.week = u.week_number AND r.year = u.year
WHERE r.region IS NOT NULL AND r.week IS NOT NULL AND r.year IS NOT NULL
GROUP BY request_id
