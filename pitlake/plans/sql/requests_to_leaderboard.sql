WITH landed_files AS (
    SELECT file_name AS file_path, requested_at AS modified_at, now() AS run_time, body AS content
    FROM {{request_outcomes}}
    WHERE outcome = 'landed'
),
race_documents AS {{raw_race_rows}},
result_feed AS {{flatten_race_results}},
driver_feed AS {{flatten_race_drivers}},
team_feed AS {{flatten_race_teams}}
SELECT * EXCLUDE (standing) FROM {{driver_leaderboard}}
