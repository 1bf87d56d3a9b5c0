WITH days AS (SELECT region, feed, trip_date, count(*) AS n FROM usable GROUP BY ALL),
gaps AS (
    SELECT region, feed, trip_date + 1 AS gap_start,
           lead(trip_date) OVER (PARTITION BY region, feed ORDER BY trip_date) - 1 AS gap_end,
           (gap_end - gap_start + 1)::INT AS gap_days
    FROM days
)
SELECT g.*, coalesce(sum(n), 0)::BIGINT AS other_feed_rows
FROM gaps g
LEFT JOIN days d ON d.region = g.region AND d.feed <> g.feed AND d.trip_date BETWEEN gap_start AND gap_end
WHERE gap_days >= 3
GROUP BY ALL
