WITH races AS (
    SELECT team_id, race_id, count(*) FILTER (points > 0) > 0 AS scored,
           row_number() OVER (PARTITION BY team_id ORDER BY min(race_date), race_id) AS position
    FROM {{numeric_facts}}
    WHERE team_id IS NOT NULL AND race_date IS NOT NULL
    GROUP BY team_id, race_id
),
streaks AS (
    SELECT *, position - max(IF(scored, 0, position)) OVER (PARTITION BY team_id ORDER BY position) AS streak
    FROM races
),
teams AS (
    SELECT team_id, count(*) AS races_entered, count(*) FILTER (scored) AS scoring_races,
           max(streak) AS longest_streak, last(streak ORDER BY position) AS current_streak,
           first(position ORDER BY streak DESC, position) FILTER (scored) AS ends_at
    FROM streaks
    GROUP BY team_id
)
SELECT t.team_id, races_entered, scoring_races, longest_streak,
       opening.race_id AS first_race_id, closing.race_id AS last_race_id, current_streak
FROM teams AS t
LEFT JOIN races AS opening ON opening.team_id = t.team_id AND opening.position = ends_at - longest_streak + 1
LEFT JOIN races AS closing ON closing.team_id = t.team_id AND closing.position = ends_at
