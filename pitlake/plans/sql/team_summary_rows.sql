-- The team summary without its refresh time.
SELECT team_id, t.name AS team_name, count(DISTINCT race_id) AS races_entered,
       count(*) FILTER (place = 1) AS wins, count(*) FILTER (place <= 3) AS podiums,
       sum(points) AS total_points, count(DISTINCT driver_id) AS drivers_used
FROM {{numeric_facts}}
JOIN {{dim_teams}} AS t USING (team_id)
WHERE t.__end_at IS NULL
GROUP BY ALL
