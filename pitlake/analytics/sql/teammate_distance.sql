WITH RECURSIVE links AS {{teammate_links}},
drivers AS (
    SELECT driver_id, first_value(driver_id) OVER (ORDER BY count(*) DESC, driver_id) AS origin_driver_id
    FROM {{fact_race_results}}
    GROUP BY driver_id
),
reached(driver_id, distance, via_driver_id) USING KEY (driver_id) AS (
    SELECT driver_id, 0, NULL::VARCHAR FROM drivers WHERE driver_id = origin_driver_id
    UNION ALL
    SELECT mate, distance + 1, min(driver_id)
    FROM reached JOIN links USING (driver_id)
    WHERE mate NOT IN (SELECT driver_id FROM recurring.reached)
    GROUP BY mate, distance
)
SELECT * FROM drivers LEFT JOIN reached USING (driver_id)
