WITH races AS (
    SELECT race_id, count(*) AS fact_rows, count(*) FILTER (place >= 1) AS classified_rows,
           count(*) FILTER (place = 1) = 0 AS no_winner,
           count(DISTINCT place) FILTER (place >= 1) < classified_rows AS shared_place,
           max(place) > count(DISTINCT place) FILTER (place >= 1) AS missing_place,
           bool_or(coalesce(place, 0) < 1 AND points > 0) AS unclassified_points,
           count(DISTINCT (season_year, race_round, race_date, circuit_id)) > 1 AS mixed_header
    FROM {{numeric_facts}}
    GROUP BY race_id
)
SELECT race_id, rule_name, fact_rows, classified_rows
FROM (
    UNPIVOT races ON no_winner, shared_place, missing_place, unclassified_points, mixed_header
    INTO NAME rule_name VALUE is_broken
)
WHERE is_broken
