WITH stated AS (
    SELECT circuit_id, regexp_extract(lap_record, '^(\d\d?):(\d\d)[.:](\d{3})$', ['m', 's', 'f']) AS record,
           try_cast(record['m'] AS BIGINT) * 60000 + try_cast(record['s'] || record['f'] AS BIGINT) AS stated_ms
    FROM {{dim_circuits}}
    WHERE __end_at IS NULL
),
fastest AS (
    SELECT * FROM {{numeric_facts}}
    WHERE lap_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY lap_ms, race_date, race_id, driver_id) = 1
)
SELECT circuit_id, stated_ms, lap_ms AS observed_ms, race_id AS observed_race_id, driver_id AS observed_driver_id,
       coalesce(['beaten', 'matched', 'standing'][sign(lap_ms - stated_ms) + 2], 'unknown') AS verdict
FROM stated LEFT JOIN fastest USING (circuit_id)
