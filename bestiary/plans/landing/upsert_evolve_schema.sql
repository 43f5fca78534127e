WITH ${landed},
writes AS (
    SELECT * FROM loaded JOIN loaded_fields USING (snapshot_epoch)
    UNION ALL BY NAME
    SELECT id, name, base_experience, -1 AS snapshot_epoch, ['name', 'base_experience'] AS fields FROM creatures
)
SELECT id,
       arg_max_null(name, snapshot_epoch) FILTER ('name' IN fields) AS name,
       arg_max_null(base_experience, snapshot_epoch) FILTER ('base_experience' IN fields) AS base_experience,
       arg_max_null(catch_rate, snapshot_epoch) FILTER ('catch_rate' IN fields) AS catch_rate,
       arg_max_null(sprite_alt, snapshot_epoch) FILTER ('sprites' IN fields) AS sprite_alt,
       arg_max_null(call_seconds, snapshot_epoch) FILTER ('calls' IN fields) AS call_seconds,
       nullif(max(snapshot_epoch), -1) AS last_epoch
FROM writes
GROUP BY id
