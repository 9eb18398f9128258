WITH newest AS (
    SELECT * FROM race_documents
    WHERE rescued_data IS NULL AND races.raceId IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY races.raceId ORDER BY load_date_time DESC, source_file_load_date DESC) = 1
),
entries AS (
    SELECT season, car.team.teamId AS team_id, (race_id, car.driver.driverId) AS entry,
           lower(trim(car.retired, ' ')) AS cause,
           count(DISTINCT entry) OVER (PARTITION BY season, team_id) AS team_entries
    FROM (SELECT season, races.raceId AS race_id, unnest(races.results) AS car FROM newest)
    WHERE car.driver.driverId IS NOT NULL AND car.team.teamId IS NOT NULL
)
SELECT season, team_id, cause, count(DISTINCT entry) AS retirements, team_entries,
       count(DISTINCT entry) / team_entries AS retirement_rate
FROM entries
WHERE cause <> ''
GROUP BY season, team_id, cause, team_entries
