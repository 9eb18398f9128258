-- The rows of a table named files, which says whether each is_rescued, in the layout of the raw table.
SELECT file_path, content, split_part(file_path, '/', -1) AS source_file_name,
       unnest(from_json(IF(is_rescued, '{}', content), '{
           "api": "VARCHAR", "url": "VARCHAR", "season": "BIGINT", "total": "BIGINT",
           "races": {
               "date": "VARCHAR", "raceId": "VARCHAR", "raceName": "VARCHAR", "round": "VARCHAR",
               "time": "VARCHAR",
               "circuit": [{
                   "circuitId": "VARCHAR", "circuitLength": "VARCHAR", "circuitName": "VARCHAR",
                   "city": "VARCHAR", "corners": "BIGINT", "country": "VARCHAR",
                   "fastestLapDriverId": "VARCHAR", "fastestLapTeamId": "VARCHAR", "fastestLapYear": "BIGINT",
                   "firstParticipationYear": "BIGINT", "lapRecord": "VARCHAR"}],
               "results": [{
                   "fastLap": "VARCHAR", "grid": "VARCHAR", "points": "DOUBLE", "position": "VARCHAR",
                   "time": "VARCHAR",
                   "driver": {
                       "birthday": "VARCHAR", "driverId": "VARCHAR", "name": "VARCHAR",
                       "nationality": "VARCHAR", "number": "BIGINT", "shortName": "VARCHAR",
                       "surname": "VARCHAR"},
                   "team": {
                       "constructorsChampionships": "BIGINT", "driversChampionships": "BIGINT",
                       "firstAppareance": "BIGINT", "nationality": "VARCHAR", "teamId": "VARCHAR",
                       "teamName": "VARCHAR"}
               }]
           }
       }')),
       IF(is_rescued, 'rescued', NULL) AS rescued_data,
       modified_at AS source_file_load_date, run_time AS load_date_time
FROM files
