WITH ${flat_creatures}, ${asked},
judged AS (
    SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_date, name, CASE
        WHEN name IS NULL THEN 'no_name'
        WHEN EXISTS (SELECT 1 FROM flat WHERE shown = asked.name AND list_has_all(games, selection)) THEN 'found'
        WHEN name IN (SELECT shown FROM flat) THEN 'filtered_out'
        WHEN trim(lower(name), ' ') IN (SELECT trim(lower(name), ' ') FROM flat) THEN 'case_or_padding'
        ELSE 'unknown_name' END AS outcome
    FROM asked
)
SELECT request_date, outcome, count(*) AS requests, count(DISTINCT name) AS names FROM judged GROUP BY ALL
