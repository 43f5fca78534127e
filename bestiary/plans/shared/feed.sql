-- The feed from version 0, each row once.
feed AS (
    SELECT *, ${content} AS content
    FROM (
        SELECT *, 'insert' AS _change_type, 0::BIGINT AS _commit_version, commit_dt AS _commit_timestamp FROM creatures
        UNION ALL BY NAME
        SELECT DISTINCT ON (id, _commit_version, _change_type) * FROM creature_changes
    )
),
states AS (SELECT * FROM feed WHERE _change_type <> 'update_preimage')
