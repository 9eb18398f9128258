-- Each pair of team-mates, in both directions.
WITH seats AS {{fact_race_results}}
SELECT DISTINCT a.driver_id, b.driver_id AS mate
FROM seats AS a JOIN seats AS b USING (race_id, team_id)
WHERE a.driver_id <> b.driver_id
