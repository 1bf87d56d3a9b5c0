WITH RECURSIVE links AS MATERIALIZED (
    SELECT row_id AS member, other_row_id FROM same_trip_pairs
    UNION
    SELECT a.row_id, b.row_id
    FROM located a JOIN located b USING (region, origin_coord, destination_coord, departure_time)
),
reachable (row_id, member) AS (
    SELECT row_id, row_id FROM located
    UNION
    SELECT row_id, other_row_id FROM reachable JOIN links USING (member)
),
clusters AS (SELECT row_id, min(member) AS cluster_id FROM reachable GROUP BY row_id),
real_trips AS (
    SELECT region, count(*) FILTER (row_id IN (SELECT row_id FROM silver)) AS kept
    FROM clusters JOIN located USING (row_id)
    GROUP BY region, cluster_id
)
SELECT region, count(*) AS real_trips, sum(kept)::BIGINT AS silver_trips,
       count(*) FILTER (kept = 0) AS lost_trips, sum(greatest(kept - 1, 0))::BIGINT AS doubled_trips
FROM real_trips
GROUP BY region
