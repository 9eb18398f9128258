WITH cars AS (SELECT *, IF(place >= 1, place, 'infinity'::DOUBLE) AS finish FROM {{numeric_facts}})
SELECT season_year, team_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races_together,
       count(*) FILTER (a.finish < b.finish) AS a_ahead, count(*) FILTER (b.finish < a.finish) AS b_ahead,
       sum(coalesce(a.points, 0)) AS a_points, sum(coalesce(b.points, 0)) AS b_points
FROM cars AS a JOIN cars AS b USING (race_id, season_year, team_id)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
