SELECT try_cast(season_year AS INT) AS season_year, race_id, car.driver.driverId AS driver_id,
       car.team.teamId AS team_id, circuits[1].circuitId AS circuit_id,
       race_name, race_round, race_date, race_time,
       car.grid AS driver_race_grid_position, car.position AS driver_race_final_position,
       car.points::FLOAT AS driver_race_points, car.fastLap AS driver_race_fast_lap,
       car.time AS driver_race_gap_with_win_time, source_file_load_date, load_date_time
FROM (SELECT *, unnest(results) AS car FROM {{valid_documents}})
