SELECT row_id, feed, extracted_at, region, origin_coord, destination_coord, datetime, datasource,
       CASE WHEN coalesce(region, origin_coord, destination_coord, datetime, datasource) IS NULL THEN 'empty_row'
            WHEN region IS NULL THEN 'missing_region'
            WHEN origin_coord IS NULL THEN 'missing_origin'
            WHEN destination_coord IS NULL THEN 'missing_destination'
            WHEN datetime IS NULL THEN 'missing_time'
            ELSE 'bad_time' END AS reason
FROM raw_trips ANTI JOIN usable USING (row_id)
