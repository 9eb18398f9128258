-- The quarantine without its load time, which is the clock of the run.
SELECT source_file_name, api, url, season, total, races.raceId AS race_id,
       len(races.results)::INT AS result_count, rescued_data, source_file_load_date
FROM race_documents
WHERE rescued_data IS NOT NULL
