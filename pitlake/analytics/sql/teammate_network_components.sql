WITH RECURSIVE links AS {{teammate_links}},
labels(driver_id, component_id) USING KEY (driver_id) AS (
    SELECT DISTINCT driver_id, driver_id FROM {{fact_race_results}}
    UNION ALL
    SELECT mate, min(labels.component_id)
    FROM labels JOIN links USING (driver_id) JOIN recurring.labels AS known ON known.driver_id = mate
    WHERE labels.component_id < known.component_id
    GROUP BY mate
)
SELECT driver_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
       count(mate) AS teammate_count
FROM labels LEFT JOIN links USING (driver_id)
GROUP BY driver_id, component_id
