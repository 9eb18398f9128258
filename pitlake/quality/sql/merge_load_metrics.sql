WITH winners AS (
    SELECT load_date_time,
           (season_year, team_id, circuit_id, race_name, race_round, race_date, race_time,
            driver_race_grid_position, driver_race_final_position, driver_race_points,
            driver_race_fast_lap, driver_race_gap_with_win_time) AS content,
           CASE WHEN row_number() OVER by_load = 1 THEN 'inserted'
                WHEN content IS DISTINCT FROM lag(content) OVER by_load THEN 'updated'
                ELSE 'unchanged' END AS effect
    FROM {{results_per_load}}
    WINDOW by_load AS (PARTITION BY race_id, driver_id ORDER BY load_date_time)
),
loads AS (
    SELECT load_date_time, count(*) AS source_rows,
           count(*) FILTER (race_id IS NULL OR driver_id IS NULL) AS rejected_rows
    FROM result_feed
    GROUP BY ALL
)
SELECT *, (sum(inserted_rows) OVER (ORDER BY load_date_time))::BIGINT AS fact_rows_after
FROM (
    SELECT load_date_time, source_rows, rejected_rows,
           source_rows - rejected_rows - count(effect) AS superseded_rows,
           count(*) FILTER (effect = 'inserted') AS inserted_rows,
           count(*) FILTER (effect = 'updated') AS updated_rows,
           count(*) FILTER (effect = 'unchanged') AS unchanged_rows
    FROM loads LEFT JOIN winners USING (load_date_time)
    GROUP BY load_date_time, source_rows, rejected_rows
)
