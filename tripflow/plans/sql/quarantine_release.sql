WITH orphans AS (SELECT row_id, GEOHASH7(o_lon, o_lat) AS o7 FROM judged WHERE region IS NULL AND o_on_map),
inferred AS (
    SELECT o.row_id, v.region AS inferred_region
    FROM (SELECT *, unnest([4, 5, 6]) AS n FROM orphans) o
    JOIN (SELECT region, o7, unnest([4, 5, 6]) AS n FROM located) v ON left(o.o7, o.n) = left(v.o7, v.n)
    GROUP BY o.row_id, v.region, o.n
    QUALIFY row_number() OVER (PARTITION BY o.row_id ORDER BY o.n DESC, count(*) DESC, v.region) = 1
),
mended AS (
    SELECT row_id, feed_rank, extracted_at, coalesce(region, inferred_region) AS new_region,
           list_transform([origin_coord, destination_coord], lambda p: if(
               regexp_full_match(p, '(?i) *point *\( *-?\d+([.,]\d+)?,? +-?\d+([.,]\d+)? *\) *'),
               'POINT (' || replace(array_to_string(regexp_extract_all(p, '-?\d+([.,]\d+)?'), ' '), ',', '.')
                   || ')',
               p
           )) AS points,
           CASE WHEN regexp_full_match(datetime, '\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND datetime[7:10] <> '0000' THEN try_strptime(datetime, '%d.%m.%Y %H:%M:%S')
                WHEN regexp_full_match(datetime, '\d{10}') THEN make_timestamp(datetime::BIGINT * 1000000)
                ELSE departure_time END AS new_time,
           md5(new_region || left(points[1], 10) || left(points[2], 10)
               || strftime(new_time, '%Y-%m-%d %H:00:00')) AS new_key
    FROM judged LEFT JOIN inferred USING (row_id)
    WHERE similarity_key IS NULL
),
outcomes AS (
    SELECT row_id, new_region AS region, new_key, week(new_time) AS week_number, year(new_time) AS year,
           CASE WHEN new_key IS NULL THEN 'held'
                WHEN new_key NOT IN (SELECT similarity_key FROM silver)
                 AND row_number() OVER (PARTITION BY new_key ORDER BY feed_rank, extracted_at, row_id) = 1
                THEN 'inserted' ELSE 'duplicate' END AS outcome
    FROM mended
),
weeks AS (
    SELECT region, week_number, year, count(*) AS trips
    FROM (SELECT region, week_number, year FROM silver
          UNION ALL SELECT region, week_number, year FROM outcomes WHERE outcome = 'inserted')
    GROUP BY ALL
)
SELECT row_id, region, outcome, new_key AS similarity_key, if(outcome = 'held', NULL, trips) AS week_trips
FROM outcomes LEFT JOIN weeks USING (region, week_number, year)
