WITH names AS (
    SELECT region, trim(regexp_replace(lower(strip_accents(region)), ' +', ' ', 'g'), ' ') AS folded,
           count(*) AS bronze_rows
    FROM raw_trips
    WHERE region IS NOT NULL
    GROUP BY region
)
SELECT region, folded, first_value(region) OVER (alike ORDER BY bronze_rows DESC, region) AS canonical,
       bronze_rows, (sum(bronze_rows) OVER alike)::BIGINT AS group_rows
FROM names
WINDOW alike AS (PARTITION BY folded)
