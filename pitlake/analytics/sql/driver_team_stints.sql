WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_date, race_id) AS position,
           position - row_number() OVER (PARTITION BY driver_id, team_id ORDER BY race_date, race_id) AS island
    FROM {{numeric_facts}}
    WHERE race_date IS NOT NULL AND team_id IS NOT NULL
)
SELECT driver_id, (row_number() OVER career)::INT AS stint_number, team_id,
       min(race_date) AS first_race_date, max(race_date) AS last_race_date, count(*) AS races_entered,
       sum(coalesce(points, 0)) AS total_points, lag(team_id) OVER career AS previous_team_id
FROM numbered
GROUP BY driver_id, team_id, island
WINDOW career AS (PARTITION BY driver_id ORDER BY min(position))
