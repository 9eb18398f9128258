SELECT * EXCLUDE (load_date_time), load_date_time AS refreshed_at
FROM {{results_per_load}}
QUALIFY load_date_time = max(load_date_time) OVER (PARTITION BY race_id, driver_id)
