-- Each request with its answer and what became of it.
WITH planned AS (
    SELECT request_id, requested_at,
           coalesce(season_year, '2024') AS season, coalesce(season_round, '1') AS race_round,
           concat(base_url, IF(ends_with(base_url, '/'), '', '/'), season, '/', race_round, '/race') AS url,
           concat(coalesce(file_prefix, 'race_results_export'), '_', season, '_', race_round, '.json') AS file_name
    FROM fetch_requests
),
answered AS (
    -- DuckDB's parser lets trailing commas, NaN and Infinity pass.
    SELECT *, json_valid(body)
           AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
           AS is_json
    FROM planned LEFT JOIN api_responses USING (url)
)
SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN is_json IS NOT TRUE THEN 'not_json'
            WHEN row_number() OVER newest_first = 1 THEN 'landed'
            ELSE 'overwritten' END AS outcome
FROM answered
WINDOW newest_first AS (PARTITION BY file_name, is_json ORDER BY requested_at DESC, request_id DESC)
