SELECT trip_id, origin_geohash, destination_geohash, region, stage AS inserted_at, stage AS last_updated,
       'gold' AS layer
FROM staged_silver
