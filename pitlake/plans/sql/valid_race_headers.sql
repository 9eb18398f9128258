SELECT api_url, season_year, race_round, race_date, race_time, race_id, race_name,
       len(circuits)::INT AS circuit_count, len(results)::INT AS result_count,
       source_file_name, source_file_load_date, load_date_time
FROM {{valid_documents}}
