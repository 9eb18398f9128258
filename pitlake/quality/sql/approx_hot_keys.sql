SELECT column_name, key_value, count(*) AS rows_estimate
FROM (UNPIVOT result_feed ON race_id, driver_id, team_id, circuit_id INTO NAME column_name VALUE key_value)
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM result_feed)
