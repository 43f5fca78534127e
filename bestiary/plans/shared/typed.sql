-- The values of each JSON `doc` in `objects` that have the expected JSON type.
typed AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
           CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
           CASE WHEN json_type(doc, '$.base_experience') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.base_experience' AS BIGINT) END AS base_experience,
           CASE WHEN json_type(doc, '$.height') LIKE '%BIGINT' THEN try_cast(doc ->> '$.height' AS BIGINT) END AS height,
           CASE WHEN json_type(doc, '$.weight') LIKE '%BIGINT' THEN try_cast(doc ->> '$.weight' AS BIGINT) END AS weight,
           CASE WHEN json_type(doc, '$.catch_rate') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.catch_rate' AS BIGINT) END AS catch_rate,
           CASE WHEN json_type(doc, '$.calls.seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.calls.seconds')::DOUBLE END AS call_seconds,
           CASE WHEN json_type(doc, '$.sprites.front_default') = 'VARCHAR' THEN doc ->> '$.sprites.front_default' END AS sprite,
           CASE WHEN json_type(doc, '$.sprites.front_alt') = 'VARCHAR' THEN doc ->> '$.sprites.front_alt' END AS sprite_alt,
           CASE WHEN json_type(doc, '$.game_indices') = 'ARRAY' THEN json_array_length(doc, '$.game_indices')::INT END AS game_entries,
           CASE WHEN json_type(doc, '$.moves') = 'ARRAY' THEN json_array_length(doc, '$.moves')::INT END AS move_entries,
           CASE WHEN json_type(doc, '$.types') = 'ARRAY' THEN json_array_length(doc, '$.types')::INT END AS type_entries
    FROM objects
)
