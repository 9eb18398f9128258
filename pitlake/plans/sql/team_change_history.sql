WITH states AS (
    SELECT *, (name, nationality, first_appearance, constructors_championships, drivers_championships) AS state,
           row_number() OVER (PARTITION BY team_id ORDER BY race_date)
           - row_number() OVER (PARTITION BY team_id, state ORDER BY race_date) AS island
    FROM {{dim_teams}}
)
SELECT team_id, name, nationality, first_appearance, constructors_championships, drivers_championships,
       min(race_date) AS __start_at, last(__end_at ORDER BY race_date) AS __end_at, count(*) AS race_dates
FROM states
GROUP BY team_id, name, nationality, first_appearance, constructors_championships, drivers_championships, island
