SELECT similarity_key, row_id, feed, region, departure_time, datasource, stage AS inserted_at
FROM staged_silver
