WITH ${feed}, ${asked},
source AS (SELECT * FROM states),
${flat},
candidates AS (
    SELECT request_id, asked.name AS wanted, selection, requested_at, id
    FROM asked JOIN (SELECT DISTINCT shown, id FROM flat) ON shown = asked.name
),
matches AS (
    SELECT * FROM candidates JOIN flat USING (id)
    WHERE _commit_version = 0 OR _commit_timestamp <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id, id ORDER BY _commit_version DESC, _change_type DESC) = 1
        AND _change_type <> 'delete' AND shown = wanted AND list_has_all(games, selection)
)
SELECT request_id, id, _commit_version AS version, base_experience, weight
FROM asked LEFT JOIN matches USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id) = 1
