WITH centres AS (
    SELECT region, list(o_lon ORDER BY o_lon)[(count(*) + 1) // 2] AS lon,
           list(o_lat ORDER BY o_lat)[(count(*) + 1) // 2] AS lat
    FROM located
    GROUP BY region
),
matches AS (
    SELECT region, place_id, match_rank,
           CASE WHEN isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
                THEN DISTANCE(lon, lat, longitude, latitude) END AS km
    FROM centres JOIN geocoder_places USING (region)
)
SELECT region,
       first(place_id ORDER BY match_rank NULLS LAST, place_id) AS best_place_id,
       first(km ORDER BY match_rank NULLS LAST, place_id) AS best_km,
       first(place_id ORDER BY km, place_id) FILTER (km IS NOT NULL) AS nearest_place_id,
       min(km) AS nearest_km,
       coalesce(best_km > 100, false) AS suspect
FROM matches
GROUP BY region
