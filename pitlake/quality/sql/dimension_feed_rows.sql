-- The three dimension feeds in one layout, with each row's attributes as one text.
SELECT 'driver_feed' AS feed_name, driver_id AS id, race_date, load_date_time,
       json_array(name, surname, shortname, nationality, birthday, number)::VARCHAR AS variant
FROM driver_feed
UNION ALL
SELECT 'team_feed', team_id, race_date, load_date_time,
       json_array(name, nationality, first_appearance, constructors_championships, drivers_championships)::VARCHAR
FROM team_feed
UNION ALL
SELECT 'circuit_feed', circuit_id, race_date, load_date_time,
       json_array(name, city, country, length, corners, first_participation_year, lap_record,
                  fastest_lap_driver_id, fastest_lap_team_id, fastest_lap_year)::VARCHAR
FROM circuit_feed
