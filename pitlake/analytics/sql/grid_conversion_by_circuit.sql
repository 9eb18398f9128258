SELECT circuit_id, count(*) AS start_count, count(*) FILTER (grid = 1) AS pole_starts,
       count(*) FILTER (grid = 1 AND place = 1) AS pole_wins, pole_wins / nullif(pole_starts, 0) AS pole_win_rate,
       count(*) FILTER (place >= 1) AS finish_count,
       avg(abs(grid::BIGINT - place)) FILTER (place >= 1) AS avg_places_moved,
       (max(grid::BIGINT - place) FILTER (place >= 1))::INT AS best_gain
FROM {{numeric_facts}}
WHERE circuit_id IS NOT NULL AND grid >= 1
GROUP BY circuit_id
