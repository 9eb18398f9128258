WITH judged AS (
    SELECT feed_name, load_date_time,
           CASE WHEN id IS NULL THEN 'null_key' WHEN race_date IS NULL THEN 'null_sequence' END AS reason
    FROM {{dimension_feed_rows}}
    UNION ALL
    SELECT 'result_feed', load_date_time, IF(race_id IS NULL OR driver_id IS NULL, 'null_key', NULL)
    FROM result_feed
)
SELECT feed_name, load_date_time, reason, count(*) AS rejected_rows, load_rows
FROM (SELECT *, count(*) OVER (PARTITION BY feed_name, load_date_time) AS load_rows FROM judged)
WHERE reason IS NOT NULL
GROUP BY ALL
