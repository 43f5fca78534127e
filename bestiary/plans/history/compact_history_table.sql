WITH ${records},
others AS (SELECT snapshot_epoch, id, count(*) - 1 AS replaced FROM records GROUP BY ALL)
SELECT snapshot_epoch, id, record_id, fetched_at, name, base_experience, weight, len(moves)::INT AS move_entries, replaced
FROM last_fetches JOIN others USING (snapshot_epoch, id)
