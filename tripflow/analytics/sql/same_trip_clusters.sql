WITH RECURSIVE links AS MATERIALIZED (SELECT row_id AS member, other_row_id FROM same_trip_pairs),
reachable (row_id, member) AS (
    SELECT row_id, row_id FROM located
    UNION
    SELECT row_id, other_row_id FROM reachable JOIN links USING (member)
),
clusters AS (SELECT row_id, min(member) AS cluster_id, count(*) AS cluster_rows FROM reachable GROUP BY row_id)
SELECT clusters.*,
       row_number() OVER (PARTITION BY cluster_id ORDER BY feed_rank, extracted_at, row_id) = 1 AS is_survivor
FROM clusters JOIN located USING (row_id)
