WITH boxes AS (
    SELECT DISTINCT region, extracted_at,
           [min(o_lat) OVER so_far, min(o_lon) OVER so_far, max(o_lat) OVER so_far, max(o_lon) OVER so_far] AS box
    FROM judged
    WHERE feed = 'cell_phone' AND region IS NOT NULL AND o_lon IS NOT NULL
    WINDOW so_far AS (PARTITION BY region ORDER BY extracted_at)
),
changes AS (
    SELECT * FROM boxes QUALIFY box IS DISTINCT FROM lag(box) OVER (PARTITION BY region ORDER BY extracted_at)
)
SELECT region, (row_number() OVER in_order)::INT AS version,
       box[1] AS min_lat, box[2] AS min_lon, box[3] AS max_lat, box[4] AS max_lon,
       extracted_at AS valid_from, lead(extracted_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY region ORDER BY extracted_at)
