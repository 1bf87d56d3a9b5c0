WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
        unnest(list_transform(range(1, greatest(len(words) - 8, 2)), lambda i: words[i:i + 9])) AS run
    FROM split WHERE side = 'item' AND len(words) > 0
),
runs AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS run
    FROM split, (SELECT DISTINCT size FROM windows) WHERE side = 'document'
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::TEXT))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON hits.doc_id = split.id
WHERE side = 'document'
