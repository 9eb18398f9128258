-- The circuit summary without its refresh time.
SELECT circuit_id, c.name AS circuit_name, city, country, count(DISTINCT race_id) AS total_races_held,
       min(f.race_date) AS first_race_date, max(f.race_date) AS last_race_date,
       lap_record AS lap_record_time, fastest_lap_driver_id
FROM {{fact_race_results}} AS f
JOIN {{dim_circuits}} AS c USING (circuit_id)
WHERE c.__end_at IS NULL
GROUP BY ALL
