SELECT 'dim_drivers' AS table_name, driver_id AS entity_id, __start_at::VARCHAR AS version_key,
       __end_at AS end_at, name AS label, load_date_time AS loaded_at
FROM {{dim_drivers}}
UNION ALL
SELECT 'dim_teams', team_id, __start_at::VARCHAR, __end_at, name, load_date_time FROM {{dim_teams}}
UNION ALL
SELECT 'dim_circuits', circuit_id, __start_at::VARCHAR, __end_at, name, load_date_time FROM {{dim_circuits}}
UNION ALL
SELECT 'fact_race_results', driver_id, race_id, NULL, driver_race_final_position, refreshed_at
FROM {{fact_race_results}}
