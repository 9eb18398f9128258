WITH pages AS (
    SELECT doc_id, source, text, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS total
    FROM documents
), lines AS (
    SELECT *, nullif(trim(line, ' ' || chr(9) || chr(13)), '') AS content
    FROM (SELECT doc_id, source, total, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM pages)
), judged AS (
    SELECT doc_id, line, position, content, content IS NOT NULL AND holders >= 5 AND holders / total > 0.02 AS removed
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS holders FROM lines)
)
SELECT doc_id, source AS host,
    if(pages.text IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT removed), '')) AS text,
    count(content)::INTEGER AS n_lines, (count(*) FILTER (removed))::INTEGER AS n_removed
FROM pages LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source, pages.text
