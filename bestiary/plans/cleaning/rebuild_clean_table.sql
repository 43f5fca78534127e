WITH ${flat_creatures}
SELECT shown AS name, id, base_experience, weight / 10 AS weight, height / 10 AS height, sprite, type_slots, game_names, bmi
FROM flat
