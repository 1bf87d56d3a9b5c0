WITH pairs AS (
    SELECT area_id, km,
           o_lat BETWEEN box[1] AND box[3] AND o_lon BETWEEN box[2] AND box[4] AS starts,
           d_lat BETWEEN box[1] AND box[3] AND d_lon BETWEEN box[2] AND box[4] AS ends,
           (box[1] - o_lat) / nullif(d_lat - o_lat, 0) AS south, (box[3] - o_lat) / nullif(d_lat - o_lat, 0) AS north,
           (box[2] - o_lon) / nullif(d_lon - o_lon, 0) AS west, (box[4] - o_lon) / nullif(d_lon - o_lon, 0) AS east,
           CASE WHEN o_lat = d_lat AND o_lat NOT BETWEEN box[1] AND box[3] THEN 0
                WHEN o_lon = d_lon AND o_lon NOT BETWEEN box[2] AND box[4] THEN 0
                ELSE greatest(0, least(1, greatest(south, north), greatest(west, east))
                                 - greatest(0, least(south, north), least(west, east))) END AS share
    FROM areas LEFT JOIN journeys USING (region)
    WHERE valid
)
SELECT area_id, count(*) FILTER (starts AND ends) AS internal_trips,
       count(*) FILTER (starts AND NOT ends) AS outbound_trips, count(*) FILTER (ends AND NOT starts) AS inbound_trips,
       count(*) FILTER (NOT starts AND NOT ends AND share > 0.000001) AS through_trips,
       coalesce(sum(share * km) FILTER (starts OR ends OR share > 0.000001), 0) AS inside_km
FROM pairs
GROUP BY area_id
