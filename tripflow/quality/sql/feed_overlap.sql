WITH reported AS (SELECT region, list(feed) AS feeds FROM usable GROUP BY region, similarity_key),
combinations AS (
    SELECT region, 'cell_phone' IN feeds AS in_cell_phone, 'car_navigation' IN feeds AS in_car_navigation,
           'app_usage' IN feeds AS in_app_usage, count(*) AS trips
    FROM reported
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY region) AS share FROM combinations
