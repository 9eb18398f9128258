SELECT path_pattern,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
            WHEN regexp_full_match(value::VARCHAR, '-?\d+') THEN 'integer'
            ELSE 'decimal' END AS value_kind,
       count(*) AS occurrences, count(DISTINCT file_path) AS file_count
FROM {{document_values}}
WHERE path_pattern <> '$'
GROUP BY ALL
