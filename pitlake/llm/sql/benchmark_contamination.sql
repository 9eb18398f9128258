WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, length, array_to_string(words[start:start + length - 1], ' ') AS passage
    FROM (
        SELECT item_id, words, least(len(words), 10) AS length, unnest(range(1, len(words) - length + 2)) AS start
        FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
    )
), document_windows AS (
    SELECT doc_id, length, unnest(starts) AS start,
        unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN starts]) AS passage
    FROM (
        SELECT doc_id, words, length, range(1, len(words) - length + 2) AS starts
        FROM texts, (SELECT DISTINCT length FROM item_windows) WHERE doc_id IS NOT NULL
    )
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + length)) AS word
        FROM document_windows JOIN item_windows USING (length, passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
