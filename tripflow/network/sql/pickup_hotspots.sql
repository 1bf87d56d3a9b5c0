WITH RECURSIVE busy AS (
    SELECT region, o7 AS cell, count(*) AS n, sum(count(*)) OVER (PARTITION BY region) AS total
    FROM journeys
    GROUP BY region, o7
    QUALIFY n >= 3 AND 1000 * n >= total
),
placed AS (SELECT *, MIDPOINT(cell, 0) AS lon, MIDPOINT(cell, 1) AS lat FROM busy),
touching AS MATERIALIZED (
    -- Cells of seven characters are 0.00137 degrees wide and high.
    SELECT region, a.cell AS member, b.cell AS neighbour
    FROM placed a JOIN placed b USING (region)
    WHERE abs(a.lat - b.lat) < 0.002 AND abs(a.lon - b.lon) NOT BETWEEN 0.002 AND 359.998
),
reachable (region, cell, member) AS (
    SELECT region, cell, cell FROM busy
    UNION
    SELECT region, cell, neighbour FROM reachable JOIN touching USING (region, member)
),
named AS (SELECT region, cell, min(member) AS hotspot FROM reachable GROUP BY ALL)
SELECT region, hotspot, count(*) AS cells, sum(n)::BIGINT AS trips,
       first(cell ORDER BY n DESC, cell) AS peak_cell, trips / max(total) AS share
FROM busy JOIN named USING (region, cell)
GROUP BY region, hotspot
