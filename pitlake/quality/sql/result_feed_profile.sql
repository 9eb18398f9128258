WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM result_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) AS row_count, count(cells.column_name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       IF(is_text, count(*) FILTER (value = ''), NULL) AS empty_count,
       IF(is_text, count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_count,
       IF(is_text, max(length(value))::INT, NULL) AS max_length
FROM (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE result_feed))
LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
