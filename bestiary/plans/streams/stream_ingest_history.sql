SELECT record_id, snapshot_epoch, fetched_at, id, name, base_experience, height, weight, sprites.front_default AS sprite,
       len(game_indices)::INT AS game_entries, len(moves)::INT AS move_entries
FROM harvest_docs
