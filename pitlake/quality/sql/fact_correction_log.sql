SELECT race_id, driver_id, load_date_time, lag(load_date_time) OVER by_load AS previous_load,
       lag(driver_race_final_position) OVER by_load AS old_position, driver_race_final_position AS new_position,
       lag(driver_race_points) OVER by_load AS old_points, driver_race_points AS new_points,
       lag(team_id) OVER by_load AS old_team_id, team_id AS new_team_id,
       lag(race_date) OVER by_load AS old_race_date, race_date AS new_race_date
FROM {{results_per_load}}
WINDOW by_load AS (PARTITION BY race_id, driver_id ORDER BY load_date_time)
QUALIFY previous_load IS NOT NULL
    AND (old_position, old_points, old_team_id, old_race_date)
        IS DISTINCT FROM (new_position, new_points, new_team_id, new_race_date)
