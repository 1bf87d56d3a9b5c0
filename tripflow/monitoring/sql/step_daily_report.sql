WITH described AS (
    SELECT *, execution_start::DATE AS run_date,
           status = 'success' AND records_inserted IS NOT NULL AND micros > 0 AS measured,
           if(status = 'fail', regexp_replace(string_split(error_message, chr(10))[1], '\d+', '#', 'g'), NULL)
               AS kind
    FROM steps
),
counted AS (SELECT *, count(kind) OVER (PARTITION BY table_name, run_date, kind) AS alike FROM described)
SELECT table_name, run_date, count(*) AS step_count,
       count(*) FILTER (status = 'success') AS successes, count(*) FILTER (status = 'fail') AS failures,
       sum(records_inserted) FILTER (measured) / (sum(micros) FILTER (measured) / 1e6) AS rows_per_second,
       first(kind ORDER BY alike DESC, kind) AS top_error
FROM counted
GROUP BY table_name, run_date
