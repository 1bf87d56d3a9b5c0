WITH labels AS (
    SELECT region, departure_month, datasource, count(*) AS delivered_rows,
           count(*) FILTER (row_id IN (SELECT row_id FROM silver)) AS silver_trips
    FROM usable
    GROUP BY region, departure_month, datasource
)
SELECT *, delivered_rows / sum(delivered_rows) OVER rivals AS share,
       (rank() OVER (rivals ORDER BY delivered_rows DESC))::INT AS share_rank
FROM labels
WINDOW rivals AS (PARTITION BY region, departure_month)
