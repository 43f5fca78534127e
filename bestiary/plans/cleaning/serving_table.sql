WITH ${flat_creatures}
SELECT id, shown AS name, primary_type, secondary_type, sprite, len(games)::INT AS game_count FROM flat
