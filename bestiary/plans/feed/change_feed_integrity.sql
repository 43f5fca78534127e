WITH ${feed},
checked AS (
    SELECT change.id, change._commit_version, change._change_type AS kind, change.content,
           first(CASE WHEN state._change_type <> 'delete' THEN state.content END
                 ORDER BY state._commit_version DESC, state._change_type DESC) AS prior
    FROM feed AS change LEFT JOIN states AS state ON state.id = change.id AND state._commit_version < change._commit_version
    WHERE change._commit_version > 0
    GROUP BY ALL
),
found AS (
    SELECT id, _commit_version, unnest([
        CASE WHEN bool_or(kind = 'update_preimage') AND NOT bool_or(kind = 'update_postimage') THEN 'missing_postimage' END,
        CASE WHEN bool_or(kind = 'update_postimage') AND NOT bool_or(kind = 'update_preimage') THEN 'missing_preimage' END,
        CASE WHEN bool_or(kind = 'insert' AND prior IS NOT NULL) THEN 'insert_of_present' END,
        CASE WHEN bool_or(kind <> 'insert' AND prior IS NULL) THEN 'change_of_absent' END,
        CASE WHEN bool_or(kind IN ('update_preimage', 'delete') AND content <> prior) THEN 'stale_image' END
    ]) AS problem
    FROM checked
    GROUP BY id, _commit_version
)
SELECT * FROM found WHERE problem IS NOT NULL
