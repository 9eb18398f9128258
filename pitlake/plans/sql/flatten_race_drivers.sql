SELECT car.driver.driverId AS driver_id, car.driver.name AS name, car.driver.surname AS surname,
       car.driver.shortName AS shortname, car.driver.nationality AS nationality,
       try_strptime(
           regexp_extract(
               regexp_replace(car.driver.birthday, '(?s)^([\s\v]*\d{4}-\d\d?-\d\d?)[T ].*', '\1'),
               '^[\s\v]*(\d{4}(-\d\d?){0,2})[\s\v]*$', 1),
           ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE AS birthday,
       try_cast(car.driver.number AS INT) AS number, race_date, load_date_time
FROM (SELECT *, unnest(results) AS car FROM {{valid_documents}})
