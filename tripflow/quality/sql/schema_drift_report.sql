WITH headers AS (
    SELECT file_id, header, ['region', 'origin_coord', 'destination_coord', 'datetime', 'datasource'] AS expected,
           coalesce(list_transform(CSV_FIELDS(header), lambda n: lower(trim(n, ' '))), []) AS names,
           list_filter(expected, lambda n: NOT list_contains(names, n)) AS missing,
           list_filter(names, lambda n: NOT list_contains(expected, n)) AS extra
    FROM landing_files
    WHERE file_name IN ('cell_phone_trips.csv', 'navigation_trips.csv', 'app_logs.csv')
),
counts AS (
    SELECT file_id, count(*) AS lines, count(*) FILTER (len(CSV_FIELDS(line_text)) <> len(names)) AS ragged
    FROM headers JOIN landing_lines USING (file_id)
    WHERE header IS NOT NULL AND trim(line_text, ' ') <> ''
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN len(missing) > 0 AND len(extra) > 0 THEN 'changed'
            WHEN len(missing) > 0 THEN 'dropped'
            WHEN len(extra) > 0 THEN 'added'
            WHEN names = expected THEN 'none' ELSE 'reordered' END AS drift,
       coalesce(array_to_string(missing, '|'), '') AS missing_columns,
       coalesce(array_to_string(extra, '|'), '') AS extra_columns,
       coalesce(lines, 0) AS data_lines, coalesce(ragged, 0) AS ragged_lines
FROM headers LEFT JOIN counts USING (file_id)
