SELECT DISTINCT car.team.teamId AS team_id, car.team.teamName AS name, car.team.nationality AS nationality,
       try_cast(car.team.firstAppareance AS INT) AS first_appearance,
       try_cast(car.team.constructorsChampionships AS INT) AS constructors_championships,
       try_cast(car.team.driversChampionships AS INT) AS drivers_championships,
       race_date, load_date_time
FROM (SELECT *, unnest(results) AS car FROM {{valid_documents}})
