WITH ${feed},
rebuilt AS (SELECT id, _commit_version AS rebuilt_version FROM states QUALIFY ${last_change_first} = 1 AND _change_type <> 'delete'),
incremental AS (
    SELECT id, max(_commit_version) AS incremental_version FROM states
    WHERE _change_type <> 'delete' AND len(types) > 0 AND len(game_indices) > 0
    GROUP BY id
)
SELECT id, CASE WHEN incremental_version IS NULL THEN 'never_streamed' WHEN rebuilt_version IS NULL THEN 'not_deleted' ELSE 'stale' END AS reason,
       rebuilt_version, incremental_version
FROM rebuilt FULL JOIN incremental USING (id)
WHERE rebuilt_version IS DISTINCT FROM incremental_version
