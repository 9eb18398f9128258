WITH files AS (
    SELECT file_path, races.raceId AS race_id, races.results AS results,
           lag(file_path) OVER by_time AS previous_file_path, content = lag(content) OVER by_time AS is_identical
    FROM {{raw_race_rows}}
    WHERE races.raceId IS NOT NULL
    WINDOW by_time AS (PARTITION BY races.raceId ORDER BY source_file_load_date, file_path)
),
drivers AS (
    SELECT file_path, car.driver.driverId AS driver_id,
           list_sort(list(DISTINCT json_array(car.position, car.points)::VARCHAR)) AS outcomes
    FROM (SELECT file_path, unnest(results) AS car FROM files)
    WHERE car.driver.driverId IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT files.file_path, driver_id,
           any_value(outcomes) FILTER (drivers.file_path = files.file_path) AS this,
           any_value(outcomes) FILTER (drivers.file_path = previous_file_path) AS previous
    FROM (SELECT *, unnest([file_path, previous_file_path]) AS side FROM files) AS files
    JOIN drivers ON drivers.file_path = side
    GROUP BY ALL
)
SELECT file_path, race_id, previous_file_path, is_identical,
       count(this) FILTER (previous IS NULL) AS drivers_added,
       count(previous) FILTER (this IS NULL) AS drivers_removed,
       count(*) FILTER (this <> previous) AS drivers_changed
FROM files LEFT JOIN sides USING (file_path)
WHERE previous_file_path IS NOT NULL
GROUP BY ALL
