-- DuckDB writes null fields, so they are cut out of the JSON: first those after a comma, then leading ones.
WITH ${records},
texts AS (
    SELECT record_id, id, content, to_json({
        'abilities': abilities, 'base_experience': base_experience, 'forms': forms, 'game_indices': game_indices,
        'height': height, 'held_items': held_items, 'is_default': is_default, 'moves': moves, 'name': name,
        'past_types': past_types, 'species': species, 'sprites': sprites, 'stats': stats, 'types': types, 'weight': weight
    })::VARCHAR AS text
    FROM records
)
SELECT record_id, id,
       sha256(regexp_replace(regexp_replace(text, ',"\w+":null', '', 'g'), '\{"\w+":null,?', '{', 'g')) AS fingerprint,
       min(record_id) OVER (PARTITION BY id, content) AS same_as
FROM texts
