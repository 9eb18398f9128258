SELECT season_year, driver_id, team_id, driver_name, team_name, wins, podiums, total_points,
       rank() OVER (ORDER BY total_points DESC) AS standing
FROM {{driver_summary_rows}}
ORDER BY total_points DESC
