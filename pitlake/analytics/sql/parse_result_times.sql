WITH parsed AS (
    SELECT race_id, driver_id, lap_ms, driver_race_gap_with_win_time AS stated,
           regexp_extract(stated, '^\+?(?:(?:(\d\d?):)?(\d\d?):)?(\d\d?)\.(\d{3})$', ['h', 'm', 's', 'f']) AS part,
           ('0' || part['h'])::BIGINT * 3600000 + ('0' || part['m'])::BIGINT * 60000
               + try_cast(part['s'] || part['f'] AS BIGINT) AS ms,
           try_cast(regexp_extract(stated, '^\+(\d{1,3}) laps?$', 1) AS INT) AS laps_behind,
           CASE WHEN ms IS NOT NULL THEN IF(stated LIKE '+%', 'gap', 'total')
                WHEN laps_behind IS NOT NULL THEN 'laps' ELSE 'other' END AS time_kind
    FROM {{numeric_facts}}
)
SELECT race_id, driver_id, lap_ms, time_kind,
       CASE time_kind WHEN 'gap' THEN ms WHEN 'total' THEN 0 END AS gap_ms, laps_behind,
       ms + IF(time_kind = 'gap', min(ms) FILTER (time_kind = 'total') OVER (PARTITION BY race_id), 0) AS race_ms
FROM parsed
