-- The landed documents in the layout of the raw table. A misfit has a mark as its rescued data.
WITH files AS (
    SELECT *, file_path IN (SELECT file_path FROM {{document_misfits}}) AS is_rescued
    FROM {{landed_documents}}
)
SELECT * FROM {{typed_files}}
