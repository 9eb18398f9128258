WITH new AS {{driver_summary_rows}},
old AS (
    WITH result_feed AS (SELECT * FROM main.result_feed WHERE load_date_time < '2024-01-01 00:00:00+00'),
         driver_feed AS (SELECT * FROM main.driver_feed WHERE load_date_time < '2024-01-01 00:00:00+00'),
         team_feed AS (SELECT * FROM main.team_feed WHERE load_date_time < '2024-01-01 00:00:00+00')
    SELECT * FROM {{driver_summary_rows}}
)
SELECT coalesce(n.season_year, o.season_year) AS season_year, coalesce(n.driver_id, o.driver_id) AS driver_id,
       coalesce(n.team_id, o.team_id) AS team_id,
       CASE WHEN o.wins IS NULL THEN 'insert' WHEN n.wins IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.driver_name AS old_driver_name, n.driver_name AS new_driver_name,
       o.team_name AS old_team_name, n.team_name AS new_team_name,
       o.races_entered AS old_races_entered, n.races_entered AS new_races_entered,
       o.wins AS old_wins, n.wins AS new_wins, o.podiums AS old_podiums, n.podiums AS new_podiums,
       o.total_points AS old_total_points, n.total_points AS new_total_points
FROM old AS o
FULL JOIN new AS n
    ON o.season_year IS NOT DISTINCT FROM n.season_year AND o.driver_id = n.driver_id AND o.team_id = n.team_id
WHERE (o.driver_name, o.team_name, o.races_entered, o.wins, o.podiums, o.total_points)
      IS DISTINCT FROM (n.driver_name, n.team_name, n.races_entered, n.wins, n.podiums, n.total_points)
