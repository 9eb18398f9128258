-- The fact with its positions and lap read as numbers.
SELECT *, driver_race_points::DOUBLE AS points,
       try_cast(regexp_extract(driver_race_final_position, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS place,
       try_cast(regexp_extract(driver_race_grid_position, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS grid,
       regexp_extract(driver_race_fast_lap, '^(\d\d?):(\d\d)[.:](\d{3})$', ['m', 's', 'f']) AS lap,
       try_cast(lap['m'] AS BIGINT) * 60000 + try_cast(lap['s'] || lap['f'] AS BIGINT) AS lap_ms
FROM {{fact_race_results}}
