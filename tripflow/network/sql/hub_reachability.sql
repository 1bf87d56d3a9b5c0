WITH RECURSIVE hubs AS (
    SELECT region, first(o6 ORDER BY n DESC, o6) AS hub
    FROM (SELECT region, o6, count(*) AS n FROM journeys GROUP BY ALL)
    GROUP BY region
),
links AS MATERIALIZED (
    SELECT region, cell, neighbour
    FROM (SELECT region, unnest([o6, d6]) AS cell, unnest([d6, o6]) AS neighbour FROM journeys WHERE o6 <> d6)
    GROUP BY ALL
    HAVING count(*) >= 2
),
reached (region, cell, legs, via) USING KEY (region, cell) AS (
    SELECT region, hub, 0, NULL::TEXT FROM hubs
    UNION ALL
    SELECT l.region, l.neighbour, min(r.legs) + 1, min(l.cell)
    FROM reached r JOIN links l USING (region, cell)
    ANTI JOIN recurring.reached seen ON seen.region = l.region AND seen.cell = l.neighbour
    GROUP BY l.region, l.neighbour
)
SELECT region, cell, hub, legs, via
FROM (SELECT DISTINCT region, unnest([o6, d6]) AS cell FROM journeys)
JOIN hubs USING (region) LEFT JOIN reached USING (region, cell)
