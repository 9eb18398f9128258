SELECT *, race_date AS __start_at, lead(race_date) OVER (PARTITION BY team_id ORDER BY race_date) AS __end_at
FROM (
    SELECT * FROM team_feed
    WHERE team_id IS NOT NULL AND race_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY team_id, race_date
        ORDER BY load_date_time DESC, name DESC, nationality DESC, first_appearance DESC,
                 constructors_championships DESC, drivers_championships DESC) = 1
)
