WITH ${landed}
SELECT file_name, id, name, base_experience, height, weight, sprite, move_entries, catch_rate FROM typed
