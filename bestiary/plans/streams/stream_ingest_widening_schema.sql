WITH ${landed}
SELECT snapshot_epoch, id, name, base_experience, catch_rate, sprite_alt, call_seconds FROM typed
