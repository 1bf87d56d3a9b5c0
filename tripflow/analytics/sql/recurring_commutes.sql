WITH routes AS (
    SELECT region, o6 AS origin_cell, d6 AS destination_cell, hour_of_day, count(*) AS trips,
           list(DISTINCT week_start ORDER BY week_start) AS weeks
    FROM journeys
    WHERE isodow(trip_date) <= 5 AND o6 <> d6
    GROUP BY ALL
),
measured AS (
    SELECT *, list_transform(weeks, lambda start, i:
                  len(list_filter(weeks, lambda later, j: j >= i AND later - start = 7 * (j - i)))) AS streaks
    FROM routes
    WHERE len(weeks) >= 4
)
SELECT region, origin_cell, destination_cell, hour_of_day, trips, len(weeks) AS active_weeks,
       list_max(streaks) AS longest_streak, weeks[list_position(streaks, longest_streak)] AS streak_start
FROM measured
