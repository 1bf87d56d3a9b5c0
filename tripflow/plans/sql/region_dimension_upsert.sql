SELECT region, country, bounding_box AS region_bounding_box, min_lat, min_lon, max_lat, max_lon,
       first_stage AS inserted_at, TIMESTAMP '2025-03-01' AS last_updated, 'gold' AS layer
FROM dimension
