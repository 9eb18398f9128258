SELECT feed_name, id AS entity_id, NULL::VARCHAR AS race_id, race_date, NULL::TIMESTAMPTZ AS load_date_time,
       count(*) AS row_count, count(DISTINCT variant) AS variant_count
FROM {{dimension_feed_rows}}
WHERE id IS NOT NULL AND race_date IS NOT NULL
GROUP BY feed_name, id, race_date
HAVING variant_count > 1
UNION ALL
SELECT 'result_feed', driver_id, race_id, NULL, load_date_time, count(*),
       count(DISTINCT (season_year, team_id, circuit_id, race_name, race_round, race_date, race_time,
                       driver_race_grid_position, driver_race_final_position, driver_race_points,
                       driver_race_fast_lap, driver_race_gap_with_win_time)) AS variant_count
FROM result_feed
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY driver_id, race_id, load_date_time
HAVING variant_count > 1
