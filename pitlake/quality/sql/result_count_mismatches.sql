SELECT source_file_name, load_date_time, url, races.raceId AS race_id, page_limit, total AS stated_total,
       coalesce(len(races.results), 0)::INT AS result_count,
       IF(result_count > total, 'more', IF(result_count = page_limit, 'page_cut', 'fewer')) AS finding
FROM race_documents
WHERE rescued_data IS NULL AND result_count <> total
