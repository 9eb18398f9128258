SELECT 'driver_performance_summary' AS table_name, driver_id AS entity_id, season_year, team_id,
       driver_name AS entity_name, races_entered AS races, wins, podiums, total_points
FROM {{driver_summary_rows}}
UNION ALL
SELECT 'team_performance_summary', team_id, NULL, NULL, team_name, races_entered, wins, podiums, total_points
FROM {{team_summary_rows}}
UNION ALL
SELECT 'circuit_summary', circuit_id, NULL, NULL, circuit_name, total_races_held, NULL, NULL, NULL
FROM {{circuit_summary_rows}}
