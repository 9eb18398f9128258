SELECT *, race_date AS __start_at, lead(race_date) OVER (PARTITION BY driver_id ORDER BY race_date) AS __end_at
FROM (
    SELECT * FROM driver_feed
    WHERE driver_id IS NOT NULL AND race_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY driver_id, race_date
        ORDER BY load_date_time DESC, name DESC, surname DESC, shortname DESC, nationality DESC,
                 birthday DESC, number DESC) = 1
)
