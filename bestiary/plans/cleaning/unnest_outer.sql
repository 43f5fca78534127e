WITH by_type AS (SELECT *, unnest(CASE WHEN len(types) > 0 THEN types ELSE [NULL] END) AS kind FROM creatures),
by_game AS (SELECT *, unnest(CASE WHEN len(game_indices) > 0 THEN game_indices ELSE [NULL] END) AS game FROM by_type)
SELECT id, name, sprites.front_default AS sprite, kind.slot AS slot, kind.type.name AS type_name,
       game.game_index AS game_index, game.version.name AS game_name
FROM by_game
