WITH ${records}
SELECT id, CASE WHEN id IN (SELECT id FROM creatures) THEN 'replaced' ELSE 'inserted' END AS action,
       name, base_experience, height, weight, len(game_indices)::INT AS game_entries, to_timestamp(snapshot_epoch) AS commit_dt
FROM newest
UNION ALL
SELECT id, 'retained', name, base_experience, height, weight, len(game_indices)::INT, commit_dt
FROM creatures ANTI JOIN newest USING (id)
