WITH ends AS (
    SELECT row_id, unnest([true, false]) AS is_origin, unnest([o_lon, d_lon]) AS lon,
           unnest([o_lat, d_lat]) AS lat
    FROM journeys
),
nearest AS (
    -- 0.3 degrees of latitude are more than 30 km.
    SELECT row_id, is_origin, place_id, region, DISTANCE(lon, lat, longitude, latitude) AS away
    FROM ends JOIN geocoder_places ON latitude BETWEEN lat - 0.3 AND lat + 0.3
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND away <= 30
    QUALIFY row_number() OVER (PARTITION BY row_id, is_origin ORDER BY away, place_id) = 1
)
SELECT o.place_id AS origin_place_id, d.place_id AS destination_place_id, o.region AS origin_name,
       d.region AS destination_name, count(*) AS trips, avg(km) AS mean_km
FROM journeys JOIN nearest o USING (row_id) JOIN nearest d USING (row_id)
WHERE o.is_origin AND NOT d.is_origin AND o.place_id <> d.place_id
GROUP BY ALL
