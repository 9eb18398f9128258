WITH loaded AS (
    SELECT DISTINCT api, season,
           try_cast(regexp_extract(races.round, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS race_round
    FROM race_documents
    WHERE rescued_data IS NULL AND api IS NOT NULL AND season IS NOT NULL AND race_round >= 1
),
gaps AS (
    SELECT api, season, lag(race_round, 1, 0) OVER (PARTITION BY api, season ORDER BY race_round) + 1 AS first_round,
           race_round - 1 AS last_round
    FROM loaded
)
SELECT *, last_round - first_round + 1 AS missing_rounds,
       concat(api, IF(ends_with(api, '/'), '', '/'), season, '/', first_round, '/race') AS first_url
FROM gaps
WHERE first_round <= last_round
