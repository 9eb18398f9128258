-- The document schema as one row per path.
WITH objects(parent, texts, integers, objects, arrays) AS (VALUES
    ('$', ['api', 'url'], ['limit', 'offset', 'season', 'total'], ['races'], []),
    ('$.races', ['date', 'raceId', 'raceName', 'round', 'time', 'url'], [],
     ['circuit[*]', 'results[*]'], ['circuit', 'results']),
    ('$.races.circuit[*]',
     ['circuitId', 'circuitLength', 'circuitName', 'city', 'country', 'fastestLapDriverId',
      'fastestLapTeamId', 'lapRecord', 'url'],
     ['corners', 'fastestLapYear', 'firstParticipationYear'], [], []),
    ('$.races.results[*]', ['fastLap', 'grid', 'position', 'retired', 'time'], ['points'],
     ['driver', 'team'], []),
    ('$.races.results[*].driver',
     ['birthday', 'driverId', 'name', 'nationality', 'shortName', 'surname', 'url'], ['number'], [], []),
    ('$.races.results[*].team', ['nationality', 'teamId', 'teamName', 'url'],
     ['constructorsChampionships', 'driversChampionships', 'firstAppareance'], [], [])
)
SELECT '$' AS path_pattern, 'OBJECT' AS expected
UNION ALL SELECT parent || '.' || unnest(texts), 'ANY' FROM objects
UNION ALL SELECT parent || '.' || unnest(integers), 'INTEGER' FROM objects
UNION ALL SELECT parent || '.' || unnest(objects.objects), 'OBJECT' FROM objects
UNION ALL SELECT parent || '.' || unnest(arrays), 'ARRAY' FROM objects
