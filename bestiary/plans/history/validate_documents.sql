WITH ${records},
found AS (
    SELECT record_id, unnest([
        CASE WHEN id IS NULL THEN 'missing_id' END,
        CASE WHEN id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM last_fetches) THEN 'superseded' END,
        CASE WHEN coalesce(name, '') = '' THEN 'missing_name' END,
        CASE WHEN coalesce(height, 0) <= 0 OR coalesce(weight, 0) <= 0 THEN 'bad_size' END,
        CASE WHEN coalesce(len(types), 0) = 0 THEN 'no_types' END,
        CASE WHEN true IN [entry.slot IS NULL OR entry.type.name IS NULL FOR entry IN types] THEN 'incomplete_type' END,
        CASE WHEN list_unique([pair.slot FOR pair IN pairs]) < len(pairs) THEN 'slot_conflict' END,
        CASE WHEN coalesce(len(game_indices), 0) = 0 THEN 'no_games' END,
        CASE WHEN coalesce(sprites.front_default, '') = '' THEN 'no_sprite' END
    ]) AS rule, id
    FROM (SELECT *, ${type_pairs} AS pairs FROM records)
)
SELECT * FROM found WHERE rule IS NOT NULL
