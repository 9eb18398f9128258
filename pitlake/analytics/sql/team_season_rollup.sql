SELECT ['team_season', 'team', 'season', 'total'][grouping(team_id, season_year) + 1] AS grain,
       team_id, season_year, count(*) AS result_count,
       count(DISTINCT race_id) AS races_entered, count(DISTINCT driver_id) AS drivers_used,
       count(*) FILTER (place = 1) AS wins, count(*) FILTER (place <= 3) AS podiums, sum(points) AS total_points
FROM {{numeric_facts}}
GROUP BY CUBE (team_id, season_year)
HAVING count(*) > 0
