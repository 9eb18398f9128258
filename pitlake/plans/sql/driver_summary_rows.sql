-- The driver summary without its refresh time.
SELECT season_year, driver_id, d.name AS driver_name, team_id, t.name AS team_name,
       count(DISTINCT race_id) AS races_entered,
       count(*) FILTER (place = 1) AS wins, count(*) FILTER (place <= 3) AS podiums,
       sum(points) AS total_points, avg(place) AS avg_finish_position,
       min(driver_race_final_position) AS best_finish_position, min(place) AS best_place
FROM {{numeric_facts}}
JOIN {{dim_drivers}} AS d USING (driver_id)
JOIN {{dim_teams}} AS t USING (team_id)
WHERE d.__end_at IS NULL AND t.__end_at IS NULL
GROUP BY ALL
