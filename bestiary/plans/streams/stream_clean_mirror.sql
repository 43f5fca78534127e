WITH ${feed},
source AS (SELECT * FROM states QUALIFY ${last_change_first} = 1 AND _change_type <> 'delete'),
${flat}
SELECT id, _commit_version, shown AS name, weight / 10 AS weight, height / 10 AS height, bmi, type_slots, game_names FROM flat
