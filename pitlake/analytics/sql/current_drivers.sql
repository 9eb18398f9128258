SELECT driver_id, name, surname, shortname, nationality, birthday, number, race_date AS current_since,
       min(race_date) OVER history AS first_seen, count(*) OVER history AS version_count
FROM {{dim_drivers}}
WINDOW history AS (PARTITION BY driver_id)
QUALIFY __end_at IS NULL
