-- DuckDB writes null fields, so they are cut out of the JSON: first those after a comma, then leading ones.
WITH texts AS (
    SELECT DISTINCT record_id, id, base_experience, height, weight, is_default, name, [
        regexp_replace(regexp_replace(value, ',"\w+":null', '', 'g'), '\{"\w+":null,?', '{', 'g')
        FOR value IN [
            to_json(abilities), to_json(forms), to_json(game_indices), to_json(held_items), to_json(moves),
            to_json(past_types), to_json(species), to_json(sprites), to_json(stats), to_json(types)
        ]::VARCHAR[]
    ] AS nested
    FROM harvest_docs
)
SELECT record_id, id, sha256(concat_ws('|',
    nested[1], base_experience, nested[2], nested[3], height, nested[4], is_default, nested[5], name,
    nested[6], nested[7], nested[8], nested[9], nested[10], weight
)) AS hash
FROM texts
