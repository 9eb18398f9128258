-- Every value of every landed document that is one JSON object without repeated keys.
WITH RECURSIVE nodes AS (
    SELECT file_path, '$' AS json_path, '$' AS path_pattern, '' AS parent_pattern, '' AS parent_type,
           content::JSON AS value, 'OBJECT' AS type
    FROM {{landed_documents}}
    WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END
      -- DuckDB's parser lets trailing commas, NaN and Infinity pass.
      AND NOT regexp_matches(regexp_replace(content, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
    UNION ALL
    SELECT file_path, json_path || step, path_pattern || IF(parent_type = 'ARRAY', '[*]', step),
           path_pattern, parent_type, value, type
    FROM (
        SELECT file_path, json_path, path_pattern, nodes.type AS parent_type, child.value, child.type,
               CASE WHEN nodes.type = 'ARRAY' THEN '[' || child.key || ']'
                    WHEN regexp_full_match(child.key, '\w+') THEN '.' || child.key
                    ELSE '["' || replace(replace(child.key, '\', '\\'), '"', '\"') || '"]' END AS step
        FROM nodes, json_each(nodes.value) AS child
        WHERE nodes.type IN ('OBJECT', 'ARRAY')
    )
)
SELECT * FROM nodes
WHERE file_path NOT IN (SELECT file_path FROM nodes GROUP BY file_path, json_path HAVING count(*) > 1)
