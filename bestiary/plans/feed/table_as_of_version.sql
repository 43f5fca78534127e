WITH ${feed}
SELECT id, _commit_version AS version, name, base_experience, height, weight, commit_dt, len(game_indices)::INT AS game_entries
FROM states
WHERE _commit_version <= 30
QUALIFY ${last_change_first} = 1 AND _change_type <> 'delete'
