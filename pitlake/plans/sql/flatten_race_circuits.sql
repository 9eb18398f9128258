SELECT c.circuitId AS circuit_id, c.circuitName AS name, c.city AS city, c.country AS country,
       c.circuitLength AS length, try_cast(c.corners AS INT) AS corners,
       try_cast(c.firstParticipationYear AS INT) AS first_participation_year, c.lapRecord AS lap_record,
       c.fastestLapDriverId AS fastest_lap_driver_id, c.fastestLapTeamId AS fastest_lap_team_id,
       try_cast(c.fastestLapYear AS INT) AS fastest_lap_year, race_date, load_date_time
FROM (SELECT *, circuits[1] AS c FROM {{valid_documents}})
