WITH races AS (
    SELECT year(min(race_date))::INT AS race_year, count(DISTINCT load_date_time) AS loads,
           make_timestamp(epoch_us(min(load_date_time)))::DATE - min(race_date) AS days
    FROM result_feed
    WHERE race_id IS NOT NULL
    GROUP BY race_id
)
SELECT race_year, count(*) AS races, count(*) FILTER (days <= 7) AS races_on_time,
       avg(days) AS avg_days_to_load, max(days)::INT AS max_days_to_load,
       count(*) FILTER (loads > 1) AS races_loaded_again
FROM races
WHERE race_year IS NOT NULL
GROUP BY race_year
