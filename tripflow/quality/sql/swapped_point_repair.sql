WITH names AS (
    SELECT DISTINCT region, trim(regexp_replace(lower(strip_accents(region)), ' +', ' ', 'g'), ' ') AS folded
    FROM raw_trips
),
medians AS (
    SELECT folded, list(x ORDER BY x)[(count(*) + 1) // 2] AS lon, list(y ORDER BY y)[(count(*) + 1) // 2] AS lat
    FROM (SELECT region, unnest([o_lon, d_lon]) AS x, unnest([o_lat, d_lat]) AS y FROM located)
    JOIN names USING (region)
    GROUP BY folded
),
attested AS (
    SELECT folded, lon, lat,
           count(*) FILTER (DISTANCE(lon, lat, o_lon, o_lat) <= 50 AND DISTANCE(lon, lat, d_lon, d_lat) <= 50) AS n
    FROM located JOIN names USING (region) JOIN medians USING (folded)
    GROUP BY folded, lon, lat HAVING n >= 3 AND 2 * n > count(*)
),
centres AS (SELECT region, lon, lat FROM names JOIN attested USING (folded)),
points AS (
    SELECT row_id, region, 'origin' AS trip_end, origin_coord AS written, o_lon AS x, o_lat AS y FROM judged
    UNION ALL
    SELECT row_id, region, 'destination', destination_coord, d_lon, d_lat FROM judged
),
swapped AS (
    SELECT row_id, trip_end, 'POINT (' || split_part(written[8:-2], ' ', 2) || ' '
                                       || split_part(written[8:-2], ' ', 1) || ')' AS righted
    FROM points JOIN centres USING (region)
    WHERE CASE WHEN abs(y) <= 180 AND abs(x) <= 90 AND (x <> 0 OR y <> 0)
               THEN DISTANCE(lon, lat, y, x) <= 50 AND (abs(y) > 90 OR DISTANCE(lon, lat, x, y) > 50) END
)
SELECT row_id, region,
       coalesce(max(righted) FILTER (trip_end = 'origin'), origin_coord) AS origin_coord,
       coalesce(max(righted) FILTER (trip_end = 'destination'), destination_coord) AS destination_coord,
       count(*)::INT AS swaps
FROM swapped JOIN raw_trips USING (row_id)
GROUP BY row_id, region, raw_trips.origin_coord, raw_trips.destination_coord
