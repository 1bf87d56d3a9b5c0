WITH withdrawn AS (
    SELECT feed, extracted_at FROM judged GROUP BY ALL HAVING 10 * count(*) FILTER (is_located) < 9 * count(*)
),
successors AS (
    SELECT similarity_key, first(row_id ORDER BY feed_rank, extracted_at, row_id) AS new_row_id
    FROM usable ANTI JOIN withdrawn USING (feed, extracted_at)
    GROUP BY similarity_key
)
SELECT similarity_key, region, row_id AS old_row_id, if(new_row_id IS NULL, 'deleted', 'replaced') AS action,
       new_row_id
FROM silver JOIN withdrawn USING (feed, extracted_at) LEFT JOIN successors USING (similarity_key)
