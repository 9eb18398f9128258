WITH faults AS (
    SELECT file_path, path_pattern, reason, count(*) AS occurrences,
           count(*) OVER (PARTITION BY file_path) AS kinds_of_fault
    FROM {{document_misfits}}
    GROUP BY file_path, path_pattern, reason
)
SELECT path_pattern, reason, sum(occurrences)::BIGINT AS occurrences, count(*) AS file_count,
       count(*) FILTER (kinds_of_fault = 1) AS sole_cause_files,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen,
       count(*) / (SELECT count(*) FROM {{landed_documents}}) AS file_share
FROM faults JOIN landed_files USING (file_path)
GROUP BY path_pattern, reason
