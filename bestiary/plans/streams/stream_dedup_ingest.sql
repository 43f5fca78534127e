SELECT DISTINCT record_id, snapshot_epoch, fetched_at, id, name, weight, len(moves)::INT AS move_entries FROM harvest_docs
