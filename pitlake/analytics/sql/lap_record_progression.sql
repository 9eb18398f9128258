WITH records AS (
    SELECT circuit_id, race_date, lap_ms, race_id, driver_id,
           min(lap_ms) OVER (PARTITION BY circuit_id ORDER BY race_date, lap_ms, race_id, driver_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - lap_ms AS improvement_ms
    FROM {{numeric_facts}}
    WHERE circuit_id IS NOT NULL AND race_date IS NOT NULL AND lap_ms IS NOT NULL
    QUALIFY coalesce(improvement_ms, 1) > 0
)
SELECT *, lead(race_date) OVER (PARTITION BY circuit_id ORDER BY race_date) AS beaten_on FROM records
