WITH progress AS (
    SELECT race_id, driver_id, season_year, race_date, (row_number() OVER season)::INT AS race_number,
           sum(coalesce(points, 0)) OVER season AS season_points,
           avg(coalesce(points, 0)) OVER (season ROWS 4 PRECEDING) AS recent_points
    FROM {{numeric_facts}}
    WHERE season_year IS NOT NULL AND race_date IS NOT NULL
    WINDOW season AS (PARTITION BY driver_id, season_year ORDER BY race_date, race_id)
)
SELECT *, (rank() OVER (PARTITION BY race_id ORDER BY season_points DESC))::INT AS standing,
       max(season_points) OVER (PARTITION BY race_id) - season_points AS points_behind
FROM progress
