-- The winning row of each race, driver and load.
SELECT * FROM result_feed
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY race_id, driver_id, load_date_time
    ORDER BY source_file_load_date DESC, season_year DESC, team_id DESC, circuit_id DESC, race_name DESC,
             race_round DESC, race_date DESC, race_time DESC, driver_race_grid_position DESC,
             driver_race_final_position DESC, driver_race_points DESC, driver_race_fast_lap DESC,
             driver_race_gap_with_win_time DESC) = 1
