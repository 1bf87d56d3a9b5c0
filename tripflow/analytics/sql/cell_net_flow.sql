WITH leaving AS (SELECT region, o6 AS cell, hour_of_day, count(*) AS n FROM journeys GROUP BY ALL),
coming AS (SELECT region, d6 AS cell, hour_of_day, count(*) AS n FROM journeys GROUP BY ALL),
hours AS (
    SELECT region, cell, hour_of_day, coalesce(leaving.n, 0) AS departures, coalesce(coming.n, 0) AS arrivals,
           arrivals - departures AS net
    FROM leaving FULL JOIN coming USING (region, cell, hour_of_day)
)
SELECT *, (sum(net) OVER (PARTITION BY region, cell ORDER BY hour_of_day))::BIGINT AS running_net FROM hours
