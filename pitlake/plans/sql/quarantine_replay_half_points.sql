WITH recovered AS MATERIALIZED (
    SELECT * FROM landed_files
    WHERE file_path IN (
        SELECT file_path FROM {{document_misfits}}
        GROUP BY file_path
        HAVING bool_and(path_pattern = '$.races.results[*].points' AND value_kind = 'number')
    )
)
SELECT file_path, car.key::INT AS result_index, content ->> '$.races.raceId' AS race_id,
       car.value ->> '$.driver.driverId' AS driver_id, car.value ->> '$.team.teamId' AS team_id,
       car.value ->> '$.position' AS final_position, (car.value ->> '$.points')::DOUBLE AS points
FROM recovered, json_each(content, '$.races.results') AS car
