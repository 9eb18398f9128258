WITH documents AS (
    SELECT *, row_number() OVER () AS document, races.circuit[1] AS circuit
    FROM race_documents
    WHERE rescued_data IS NULL
),
cars AS (SELECT document, unnest(races.results) AS car FROM documents),
fields(field_name) AS (
    SELECT unnest(['season', 'round', 'date', 'corners', 'firstParticipationYear', 'fastestLapYear', 'birthday',
                   'number', 'firstAppareance', 'constructorsChampionships', 'driversChampionships'])
),
source_values(document, field_name, text) AS (
    SELECT document, 'season', season::VARCHAR FROM documents
    UNION ALL SELECT document, 'round', races.round FROM documents
    UNION ALL SELECT document, 'date', races.date FROM documents
    UNION ALL SELECT document, 'corners', circuit.corners FROM documents
    UNION ALL SELECT document, 'firstParticipationYear', circuit.firstParticipationYear FROM documents
    UNION ALL SELECT document, 'fastestLapYear', circuit.fastestLapYear FROM documents
    UNION ALL SELECT document, 'birthday', car.driver.birthday FROM cars
    UNION ALL SELECT document, 'number', car.driver.number FROM cars
    UNION ALL SELECT document, 'firstAppareance', car.team.firstAppareance FROM cars
    UNION ALL SELECT document, 'constructorsChampionships', car.team.constructorsChampionships FROM cars
    UNION ALL SELECT document, 'driversChampionships', car.team.driversChampionships FROM cars
),
converted AS (
    SELECT *,
           CASE WHEN field_name IN ('date', 'birthday') THEN
               try_strptime(
                   regexp_extract(
                       regexp_replace(text, '(?s)^([\s\v]*\d{4}-\d\d?-\d\d?)[T ].*', '\1'),
                       '^[\s\v]*(\d{4}(-\d\d?){0,2})[\s\v]*$', 1),
                   ['%Y-%m-%d', '%Y-%m', '%Y']) IS NULL
           ELSE try_cast(regexp_extract(text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) IS NULL END AS is_lost
    FROM source_values
    WHERE text IS NOT NULL
)
SELECT field_name, count(text) AS present_values, count(*) FILTER (is_lost) AS lost_values,
       count(DISTINCT document) FILTER (is_lost) AS documents_affected,
       min(text) FILTER (is_lost) AS least_lost_value
FROM fields LEFT JOIN converted USING (field_name)
GROUP BY field_name
