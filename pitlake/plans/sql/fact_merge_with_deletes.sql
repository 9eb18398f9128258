SELECT f.race_id, f.driver_id, f.team_id, f.driver_race_final_position, f.driver_race_points, f.refreshed_at,
       count(later.race_id) > 0 AS is_deleted, min(later.load_date_time) AS deleted_at
FROM {{fact_race_results}} AS f
LEFT JOIN (SELECT DISTINCT race_id, load_date_time, source_file_load_date FROM result_feed) AS later
    ON later.race_id = f.race_id
   AND (later.load_date_time, later.source_file_load_date) > (f.refreshed_at, f.source_file_load_date)
GROUP BY ALL
