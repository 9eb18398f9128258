SELECT driver_id, name, surname, count(*) AS races_entered, count(DISTINCT season_year) AS seasons,
       count(DISTINCT team_id) AS teams, count(*) FILTER (place = 1) AS wins,
       count(*) FILTER (place <= 3) AS podiums, sum(points) AS total_points,
       min(race_date) AS first_race_date, max(race_date) AS last_race_date,
       min(race_date) FILTER (place = 1) AS first_win_date, (min(race_date) - birthday)::INT AS debut_age_days
FROM {{numeric_facts}} JOIN {{current_drivers}} USING (driver_id)
GROUP BY driver_id, name, surname, birthday
