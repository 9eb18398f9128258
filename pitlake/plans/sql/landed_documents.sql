-- The landed files that a load reads.
SELECT * FROM landed_files
WHERE content <> '' AND ends_with(file_path, '.json') AND NOT regexp_matches(file_path, '(^|/)[_.]')
