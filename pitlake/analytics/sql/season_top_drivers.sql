WITH totals AS (
    SELECT season_year, driver_id, count(*) AS races_entered, count(*) FILTER (place = 1) AS wins,
           count(*) FILTER (place <= 3) AS podiums, sum(coalesce(points, 0)) AS total_points
    FROM {{numeric_facts}}
    WHERE season_year IS NOT NULL
    GROUP BY ALL
)
SELECT season_year,
       (row_number() OVER (season ORDER BY total_points DESC, wins DESC, podiums DESC, driver_id))::INT AS standing,
       driver_id, races_entered, wins, podiums, total_points,
       max(total_points) OVER season - total_points AS points_behind
FROM totals
WINDOW season AS (PARTITION BY season_year)
QUALIFY standing <= 10
