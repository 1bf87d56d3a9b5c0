-- Definitions shared by the cross-check statements, over the rows of raw_trips.
-- DuckDB evaluates only those that a statement uses.
parsed AS (
    SELECT *,
           coalesce(list_position(['cell_phone', 'car_navigation', 'app_usage'], feed), 4) AS feed_rank,
           CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND datetime >= '0001' THEN try_cast(datetime AS TIMESTAMP) END AS departure_time,
           COORDINATE(origin_coord, 1) AS o_lon, COORDINATE(origin_coord, 2) AS o_lat,
           COORDINATE(destination_coord, 1) AS d_lon, COORDINATE(destination_coord, 2) AS d_lat
    FROM raw_trips
),

judged AS (
    SELECT *,
           departure_time::DATE AS trip_date,
           date_trunc('week', departure_time)::DATE AS week_start,
           date_trunc('month', departure_time)::DATE AS departure_month,
           week(departure_time)::INT AS week_number,
           year(departure_time)::INT AS year,
           hour(departure_time)::INT AS hour_of_day,
           left(origin_coord, 10) AS origin_geohash,
           left(destination_coord, 10) AS destination_geohash,
           md5(region || origin_geohash || destination_geohash
               || strftime(departure_time, '%Y-%m-%d %H:00:00')) AS similarity_key,
           coalesce(abs(o_lon) <= 180 AND abs(o_lat) <= 90 AND (o_lon <> 0 OR o_lat <> 0), false) AS o_on_map,
           coalesce(abs(d_lon) <= 180 AND abs(d_lat) <= 90 AND (d_lon <> 0 OR d_lat <> 0), false) AS d_on_map,
           similarity_key IS NOT NULL AND o_on_map AND d_on_map AS is_located,
           -- The clock of the first stage of a two-stage backfill that sees the row.
           if(extracted_at < TIMESTAMP '2024-10-01', TIMESTAMP '2024-10-01', TIMESTAMP '2025-03-01') AS stage
    FROM parsed
),

usable AS (
    SELECT *, similarity_key::UUID::TEXT AS trip_id FROM judged WHERE similarity_key IS NOT NULL
),

silver AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY similarity_key ORDER BY feed_rank, extracted_at, row_id) = 1
),

staged_silver AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY similarity_key ORDER BY stage, feed_rank, extracted_at, row_id) = 1
),

located AS (
    SELECT *, GEOHASH7(o_lon, o_lat) AS o7, GEOHASH7(d_lon, d_lat) AS d7,
           left(o7, 6) AS o6, left(d7, 6) AS d6, left(o7, 5) AS o5, left(d7, 5) AS d5,
           DISTANCE(o_lon, o_lat, d_lon, d_lat) AS km
    FROM judged WHERE is_located
),

journeys AS (
    SELECT * FROM located
    QUALIFY row_id = min(row_id) OVER (PARTITION BY region, origin_coord, destination_coord, departure_time)
),

same_trip_pairs AS (
    SELECT a.row_id, b.row_id AS other_row_id, b.feed AS other_feed,
           date_diff('second', a.departure_time, b.departure_time) AS offset_s
    FROM located a JOIN located b ON a.region = b.region AND a.feed <> b.feed
     AND b.departure_time BETWEEN a.departure_time - INTERVAL 120 SECOND AND a.departure_time + INTERVAL 120 SECOND
    WHERE DISTANCE(a.o_lon, a.o_lat, b.o_lon, b.o_lat) <= 0.15
      AND DISTANCE(a.d_lon, a.d_lat, b.d_lon, b.d_lat) <= 0.15
),

best_matches AS (
    SELECT *,
           CASE WHEN json_valid(raw) THEN
               CASE WHEN json_type(raw, '$.address.country') = 'VARCHAR'
                    THEN nullif(json_extract_string(raw, '$.address.country'), '') END END AS from_reply,
           trim(string_split(display_address, ',')[-1], ' ') AS from_address
    FROM geocoder_places
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY match_rank NULLS LAST, place_id) = 1
),

countries AS (
    SELECT region, place_id, coalesce(from_reply, from_address, 'Region not found') AS country,
           CASE WHEN from_reply IS NOT NULL THEN 'reply'
                WHEN from_address IS NOT NULL THEN 'address' ELSE 'none' END AS taken_from
    FROM (SELECT DISTINCT region FROM raw_trips WHERE region IS NOT NULL) LEFT JOIN best_matches USING (region)
),

dimension AS (
    SELECT region, country, min(o_lat) AS min_lat, min(o_lon) AS min_lon, max(o_lat) AS max_lat,
           max(o_lon) AS max_lon, min(stage) AS first_stage,
           concat_ws(',', BOUND_TEXT(min_lat), BOUND_TEXT(min_lon), BOUND_TEXT(max_lat), BOUND_TEXT(max_lon))
               AS bounding_box
    FROM judged JOIN countries USING (region) WHERE feed = 'cell_phone' GROUP BY region, country
),

region_weeks AS (
    SELECT region, week_number, year, count(*) AS total_trips, count(*) / 7 AS weekly_avg, country, bounding_box
    FROM silver LEFT JOIN dimension USING (region) GROUP BY ALL
),

areas AS (
    SELECT area_id, region, list_transform(string_split(bounding_box, ','), lambda n: try_cast(n AS DOUBLE)) AS box,
           coalesce(region IS NOT NULL AND box[1] <= box[3] AND box[2] <= box[4]
                    AND regexp_full_match(bounding_box || ',', '( *-?\d+(\.\d+)? *,){4}'), false) AS valid
    FROM area_requests
),

area_journeys AS (
    SELECT area_id, week_start FROM areas JOIN journeys USING (region)
    WHERE valid AND o_lat BETWEEN box[1] AND box[3] AND o_lon BETWEEN box[2] AND box[4]
),

steps AS (
    SELECT *, date_diff('microsecond', execution_start, execution_end) AS micros FROM log_events
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY event_id DESC) = 1
)
