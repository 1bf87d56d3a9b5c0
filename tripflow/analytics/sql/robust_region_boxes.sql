WITH ends AS (SELECT region, unnest([o_lon, d_lon]) AS lon, unnest([o_lat, d_lat]) AS lat FROM located),
sorted AS (
    SELECT region, count(*) AS points, list(lat ORDER BY lat) AS lats, list(lon ORDER BY lon) AS lons,
           (points + 99) // 100 AS low, (99 * points + 99) // 100 AS high
    FROM ends
    GROUP BY region
),
boxes AS (
    SELECT region, points, lats[low] AS min_lat, lons[low] AS min_lon, lats[high] AS max_lat,
           lons[high] AS max_lon
    FROM sorted
)
SELECT boxes.*,
       count(*) FILTER (lat < min_lat OR lat > max_lat OR lon < min_lon OR lon > max_lon) AS outside_points
FROM boxes JOIN ends USING (region)
GROUP BY ALL
