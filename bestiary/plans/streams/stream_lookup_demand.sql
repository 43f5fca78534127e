WITH ${flat_creatures}, ${asked},
resolved AS (
    SELECT request_id, requested_at, min(id) AS id
    FROM asked JOIN flat ON shown = asked.name AND list_has_all(games, selection)
    GROUP BY ALL
)
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_date, id, count(*) AS lookups, max(requested_at) AS last_requested_at
FROM resolved
GROUP BY ALL
