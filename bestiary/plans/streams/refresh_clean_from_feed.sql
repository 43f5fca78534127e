WITH ${feed},
source AS (
    SELECT * FROM states WHERE _change_type <> 'delete' AND len(types) > 0 AND len(game_indices) > 0
    QUALIFY ${last_change_first} = 1
),
${flat}
SELECT shown AS name, id, base_experience, weight, height, sprite, _change_type, _commit_version, _commit_timestamp,
       type_slots, game_names, raw_bmi AS bmi
FROM flat
