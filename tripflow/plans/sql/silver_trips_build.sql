SELECT similarity_key, trip_id, region, origin_geohash, destination_geohash, departure_time, datasource,
       'silver' AS layer
FROM silver
