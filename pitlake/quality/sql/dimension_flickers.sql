WITH versions AS (
    SELECT 'driver_feed' AS feed_name, * RENAME (driver_id AS entity_id) FROM {{dim_drivers}}
    UNION ALL BY NAME SELECT 'team_feed' AS feed_name, * RENAME (team_id AS entity_id) FROM {{dim_teams}}
    UNION ALL BY NAME
    SELECT 'circuit_feed' AS feed_name, * RENAME (circuit_id AS entity_id) FROM {{dim_circuits}}
),
cells AS (
    FROM (
        SELECT race_date, COLUMNS(* EXCLUDE (race_date, load_date_time, __start_at, __end_at))::VARCHAR
        FROM versions
    )
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (feed_name, entity_id, race_date))))
)
SELECT feed_name, entity_id, race_date, attribute, value, lag(value) OVER by_date AS usual_value,
       CASE WHEN value IS NULL THEN 'missing'
            WHEN lower(nullif(trim(value, ' '), '')) = lower(trim(usual_value, ' ')) THEN 'case_or_padding'
            ELSE 'other_value' END AS kind
FROM cells
WINDOW by_date AS (PARTITION BY feed_name, entity_id, attribute ORDER BY race_date)
QUALIFY usual_value = lead(value) OVER by_date AND value IS DISTINCT FROM usual_value
