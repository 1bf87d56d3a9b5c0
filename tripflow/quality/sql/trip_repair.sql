WITH mended AS (
    SELECT row_id, region, [origin_coord, destination_coord, datetime] AS before,
           list_transform([origin_coord, destination_coord], lambda p: if(
               regexp_full_match(p, '(?i) *point *\( *-?\d+([.,]\d+)?,? +-?\d+([.,]\d+)? *\) *'),
               'POINT (' || replace(array_to_string(regexp_extract_all(p, '-?\d+([.,]\d+)?'), ' '), ',', '.')
                   || ')',
               p
           )) AS points,
           CASE WHEN regexp_full_match(datetime, '\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND datetime[7:10] <> '0000' THEN try_strptime(datetime, '%d.%m.%Y %H:%M:%S')
                WHEN regexp_full_match(datetime, '\d{10}') THEN make_timestamp(datetime::BIGINT * 1000000)
           END AS new_time,
           departure_time
    FROM judged
),
changed AS (
    SELECT row_id, points[1] AS origin_coord, points[2] AS destination_coord,
           coalesce(strftime(new_time, '%Y-%m-%d %H:%M:%S'), before[3]) AS datetime,
           (points[1] IS DISTINCT FROM before[1])::INT + (points[2] IS DISTINCT FROM before[2])::INT
               + (new_time IS NOT NULL)::INT AS repairs,
           region IS NOT NULL AND coalesce(new_time, departure_time) IS NOT NULL AND len(list_filter(
               points,
               lambda p: abs(COORDINATE(p, 1)) <= 180 AND abs(COORDINATE(p, 2)) <= 90
                         AND (COORDINATE(p, 1) <> 0 OR COORDINATE(p, 2) <> 0)
           )) = 2 AS is_located
    FROM mended
)
SELECT * FROM changed WHERE repairs > 0
