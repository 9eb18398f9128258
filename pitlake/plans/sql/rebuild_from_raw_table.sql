WITH result_feed AS {{flatten_race_results}}, circuit_feed AS {{flatten_race_circuits}}
SELECT * FROM {{circuit_summary_rows}}
