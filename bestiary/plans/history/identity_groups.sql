WITH RECURSIVE held AS (
    SELECT DISTINCT id, nullif(nullif(lower(name), ''), 'unknown') AS name
    FROM (SELECT id, name FROM creatures UNION ALL SELECT id, name FROM harvest_docs)
    WHERE id IS NOT NULL
),
links AS (SELECT DISTINCT one.id, other.id AS other FROM held AS one JOIN held AS other USING (name)),
reached AS (
    SELECT id, id AS origin FROM held
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
),
grouped AS (SELECT id, min(origin) AS group_id FROM reached GROUP BY id),
sizes AS (
    SELECT group_id, count(DISTINCT id) AS group_size, count(DISTINCT name) AS group_names
    FROM grouped JOIN held USING (id)
    GROUP BY group_id
)
SELECT id, group_id, group_size, group_names FROM grouped JOIN sizes USING (group_id)
