SELECT url AS api_url, season AS season_year,
       try_cast(regexp_extract(races.round, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS race_round,
       try_strptime(
           regexp_extract(
               regexp_replace(races.date, '(?s)^([\s\v]*\d{4}-\d\d?-\d\d?)[T ].*', '\1'),
               '^[\s\v]*(\d{4}(-\d\d?){0,2})[\s\v]*$', 1),
           ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE AS race_date,
       races.time AS race_time, races.raceId AS race_id, races.raceName AS race_name,
       races.circuit AS circuits, races.results AS results,
       source_file_name, source_file_load_date, load_date_time
FROM race_documents
WHERE rescued_data IS NULL
