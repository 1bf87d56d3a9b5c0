WITH ends AS (SELECT unnest([o7, d7]) AS finest, unnest([true, false]) AS is_origin FROM located),
cells AS (
    SELECT left(finest, cell_length) AS cell, cell_length, count(*) FILTER (is_origin) AS origins,
           count(*) FILTER (NOT is_origin) AS destinations
    FROM (SELECT *, unnest([3, 4, 5, 6, 7]) AS cell_length FROM ends)
    GROUP BY ALL
)
SELECT *, MIDPOINT(cell, 0) AS centre_lon, MIDPOINT(cell, 1) AS centre_lat FROM cells
