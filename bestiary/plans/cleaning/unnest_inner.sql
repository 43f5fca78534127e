WITH ${feed},
by_type AS (SELECT *, unnest(types) AS kind FROM feed WHERE _commit_version > 0 AND _change_type IN ('insert', 'update_postimage')),
by_game AS (SELECT *, unnest(game_indices) AS game FROM by_type)
SELECT id, _change_type, _commit_version, _commit_timestamp, kind.slot AS slot, kind.type.name AS type_name,
       game.version.name AS game_name
FROM by_game
