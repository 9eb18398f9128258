SELECT file_path, rescued_data IS NOT NULL AS is_rescued, api, url, season, total, races.raceId AS race_id,
       races.round AS round_text, races.date AS date_text, len(races.circuit)::INT AS circuit_count,
       len(races.results)::INT AS result_count, source_file_name, source_file_load_date, load_date_time
FROM {{raw_race_rows}}
