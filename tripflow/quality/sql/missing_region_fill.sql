WITH orphans AS (SELECT row_id, GEOHASH7(o_lon, o_lat) AS o7 FROM judged WHERE region IS NULL AND o_on_map),
votes AS (
    SELECT o.row_id, v.region AS inferred_region, o.n AS cell_length,
           count(*) / sum(count(*)) OVER (PARTITION BY o.row_id, o.n) AS confidence
    FROM (SELECT *, unnest([4, 5, 6]) AS n FROM orphans) o
    JOIN (SELECT region, o7, unnest([4, 5, 6]) AS n FROM located) v ON left(o.o7, o.n) = left(v.o7, v.n)
    GROUP BY o.row_id, v.region, o.n
)
SELECT row_id, inferred_region, cell_length, confidence
FROM orphans LEFT JOIN votes USING (row_id)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY cell_length DESC, confidence DESC, inferred_region) = 1
