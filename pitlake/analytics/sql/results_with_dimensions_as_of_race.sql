SELECT f.race_id, f.driver_id, f.race_date, f.team_id, f.circuit_id,
       d.surname AS driver_surname, d.number AS driver_number, t.name AS team_name,
       c.name AS circuit_name, c.lap_record,
       d.__start_at AS driver_since, t.__start_at AS team_since, c.__start_at AS circuit_since
FROM {{fact_race_results}} AS f
ASOF LEFT JOIN {{dim_drivers}} AS d ON f.driver_id = d.driver_id AND f.race_date >= d.__start_at
ASOF LEFT JOIN {{dim_teams}} AS t ON f.team_id = t.team_id AND f.race_date >= t.__start_at
ASOF LEFT JOIN {{dim_circuits}} AS c ON f.circuit_id = c.circuit_id AND f.race_date >= c.__start_at
