SELECT request_id, url, http_status, file_name, outcome,
       IF(outcome = 'landed', body, NULL) ->> '$.races.raceId' AS race_id,
       CASE WHEN outcome <> 'landed' THEN NULL
            WHEN regexp_matches(file_name, '[/\x00]') OR strlen(file_name) > 255 THEN sha256(file_name) || '.json'
            ELSE file_name END AS stored_path
FROM {{request_outcomes}}
