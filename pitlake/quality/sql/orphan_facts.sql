WITH links AS (
    SELECT race_id, driver_id, unnest(['driver', 'team', 'circuit']) AS dimension_name,
           unnest([driver_id, team_id, circuit_id]) AS missing_id, driver_race_points
    FROM {{fact_race_results}}
),
known AS (SELECT feed_name, id, count(race_date) AS dated_rows FROM {{dimension_feed_rows}} GROUP BY ALL)
SELECT race_id, driver_id, dimension_name, missing_id,
       CASE WHEN missing_id IS NULL THEN 'null_id' WHEN dated_rows = 0 THEN 'undated_only'
            ELSE 'unknown_id' END AS reason,
       driver_race_points
FROM links LEFT JOIN known ON feed_name = dimension_name || '_feed' AND id = missing_id
WHERE coalesce(dated_rows, 0) = 0
