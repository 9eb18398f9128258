SELECT driver_id, first_value(driver_id) OVER (person ORDER BY first_seen, driver_id) AS canonical_driver_id,
       count(*) OVER person AS id_count
FROM {{current_drivers}}
WHERE birthday IS NOT NULL AND trim(name, ' ') <> '' AND trim(surname, ' ') <> ''
WINDOW person AS (PARTITION BY birthday, lower(trim(name, ' ')), lower(trim(surname, ' ')))
QUALIFY id_count > 1
