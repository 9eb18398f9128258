WITH states AS (
    SELECT * FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC, event_type DESC, value DESC) = 1
),
starts AS (
    SELECT * FROM states
    WINDOW by_time AS (PARTITION BY user_id ORDER BY ts)
    QUALIFY row_number() OVER by_time = 1 OR event_type IS DISTINCT FROM lag(event_type) OVER by_time
)
SELECT user_id, ts AS __start_at, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS __end_at,
       event_type, event_id, value
FROM starts
