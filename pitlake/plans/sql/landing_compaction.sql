SELECT file_path, source_file_load_date AS modified_at, season, races.raceId AS race_id,
       len(races.results)::INT AS result_count,
       list_sum([car.points FOR car IN races.results])::BIGINT AS total_points
FROM {{raw_race_rows}}
WHERE rescued_data IS NULL
