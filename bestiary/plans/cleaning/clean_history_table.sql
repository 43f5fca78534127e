WITH source AS (
    SELECT name, id, base_experience, weight, height, {'front_default': sprites.front_default} AS sprites,
           flatten(list(types)) AS types, flatten(list(game_indices)) AS game_indices
    FROM harvest_docs
    GROUP BY ALL
),
${flat}
SELECT shown AS name, id, base_experience, weight / 10 AS weight, height / 10 AS height, sprite, type_slots, game_names, bmi
FROM flat
