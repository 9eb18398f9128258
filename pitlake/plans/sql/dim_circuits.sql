SELECT *, race_date AS __start_at, lead(race_date) OVER (PARTITION BY circuit_id ORDER BY race_date) AS __end_at
FROM (
    SELECT * FROM circuit_feed
    WHERE circuit_id IS NOT NULL AND race_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY circuit_id, race_date
        ORDER BY load_date_time DESC, name DESC, city DESC, country DESC, length DESC, corners DESC,
                 first_participation_year DESC, lap_record DESC, fastest_lap_driver_id DESC,
                 fastest_lap_team_id DESC, fastest_lap_year DESC) = 1
)
