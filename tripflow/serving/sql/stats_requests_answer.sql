SELECT request_id,
       CASE WHEN r.region IS NULL OR r.week IS NULL OR r.year IS NULL THEN 'invalid'
            WHEN total_trips IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       r.region, country, weekly_avg, bounding_box,
       CASE WHEN outcome = 'ok' THEN json_object(
           'region', r.region, 'country', country, 'weekly_avg', weekly_avg, 'bounding_box', bounding_box
       )::TEXT END AS document
FROM (SELECT DISTINCT * FROM stats_requests) r
LEFT JOIN region_weeks w ON r.region = w.region AND r.week = w.week_number AND r.year = w.year
