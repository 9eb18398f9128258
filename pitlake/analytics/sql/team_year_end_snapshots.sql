WITH ranked AS (
    SELECT *, year(race_date) AS race_year, year(make_timestamp(epoch_us(load_date_time))) AS load_year,
           {'name': name, 'titles': constructors_championships, 'date': race_date} AS state,
           row_number() OVER (
               PARTITION BY team_id
               ORDER BY race_date DESC, load_date_time DESC, name DESC, nationality DESC,
                        first_appearance DESC, constructors_championships DESC) AS position
    FROM team_feed
    WHERE team_id IS NOT NULL AND race_date IS NOT NULL
),
years AS (
    SELECT team_id, unnest(generate_series(min(race_year), max(race_year)))::INT AS snapshot_year
    FROM ranked
    GROUP BY team_id
),
snapshots AS (
    SELECT team_id, snapshot_year, min_by(state, position) AS restated,
           min_by(state, position) FILTER (load_year <= snapshot_year) AS known
    FROM years JOIN ranked USING (team_id)
    WHERE race_year <= snapshot_year
    GROUP BY ALL
)
SELECT team_id, snapshot_year, restated.name AS name, restated.titles AS constructors_championships,
       restated.date AS version_date, known.name AS known_name,
       known.titles AS known_constructors_championships, known.date AS known_version_date,
       restated IS DISTINCT FROM known AS is_restated
FROM snapshots
