WITH versions AS (
    SELECT DISTINCT feed_name, id, race_date, load_date_time
    FROM {{dimension_feed_rows}}
    WHERE id IS NOT NULL AND race_date IS NOT NULL
),
judged AS (
    SELECT *, load_date_time > min(load_date_time) OVER (PARTITION BY feed_name, id, race_date) AS is_repeated,
           max(race_date) OVER (PARTITION BY feed_name, id ORDER BY epoch_us(load_date_time)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - race_date AS days_late
    FROM versions
)
SELECT feed_name, load_date_time, count(*) AS version_count, count(*) FILTER (is_repeated) AS repeated_versions,
       count(*) FILTER (is_late) AS late_versions, count(DISTINCT id) FILTER (is_late) AS late_ids,
       max(days_late::INT) FILTER (is_late) AS max_days_late
FROM (SELECT *, days_late > 0 AND NOT is_repeated AS is_late FROM judged)
GROUP BY ALL
