SELECT region, departure_month, departure_time AS window_start, peak_trips, origin_cells
FROM (
    SELECT *, count(*) OVER ahead AS peak_trips, count(DISTINCT o6) OVER ahead AS origin_cells
    FROM journeys
    WINDOW ahead AS (
        PARTITION BY region ORDER BY departure_time RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING
    )
)
QUALIFY row_number() OVER (PARTITION BY region, departure_month ORDER BY peak_trips DESC, departure_time) = 1
