WITH contents AS (
    SELECT feed, extracted_at, to_json([region, origin_coord, destination_coord, datetime, datasource]) AS content
    FROM raw_trips
),
marked AS (
    SELECT *,
           extracted_at > min(extracted_at) OVER (PARTITION BY content, feed) AS in_feed,
           extracted_at > min(extracted_at) OVER (PARTITION BY content) AS anywhere
    FROM contents
)
SELECT feed, extracted_at, count(*) AS total_rows, count(DISTINCT content) AS distinct_rows,
       count(DISTINCT content) FILTER (in_feed) AS seen_in_feed,
       count(DISTINCT content) FILTER (anywhere) AS seen_anywhere,
       seen_in_feed = distinct_rows AS is_resend
FROM marked
GROUP BY feed, extracted_at
