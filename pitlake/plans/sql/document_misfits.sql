-- Every place where a landed document departs from the schema.
WITH found AS {{document_values}}, fields AS {{document_fields}}
SELECT file_path, json_path, found.path_pattern,
       IF(own.expected IS NULL, 'unknown_key', 'wrong_kind') AS reason,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS value_kind,
       coalesce(value::VARCHAR, 'null') AS rescued_value
FROM found
JOIN fields AS parent ON parent.path_pattern = found.parent_pattern AND parent.expected = found.parent_type
LEFT JOIN fields AS own ON own.path_pattern = found.path_pattern
WHERE (own.expected IN ('ANY', type)
       OR own.expected IS NOT NULL AND type = 'NULL'
       OR own.expected = 'INTEGER' AND type LIKE '%BIGINT' AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL
      ) IS NOT TRUE
UNION ALL
SELECT file_path, '$', '$', 'malformed', 'text', content
FROM {{landed_documents}} ANTI JOIN found USING (file_path)
