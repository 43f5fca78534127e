SELECT id, record_id, fetched_at, name, base_experience, height, weight, len(game_indices)::INT AS game_entries
FROM (SELECT * FROM harvest_docs UNION ALL BY NAME SELECT * FROM creatures)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, record_id DESC) = 1
