WITH ${tries},
objects AS (SELECT snapshot_epoch, requested_id, try_cast(body AS JSON) AS doc FROM tries WHERE try = 1 AND status = 200),
${typed},
harvested AS (
    SELECT id, name, weight, height, unnest(json_transform(doc, '{
        "sprites": {"front_default": "VARCHAR"},
        "types": [{"slot": "BIGINT", "type": {"name": "VARCHAR"}}],
        "game_indices": [{"version": {"name": "VARCHAR"}}]}'))
    FROM (SELECT * FROM typed WHERE id = requested_id QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_epoch DESC) = 1)
),
source AS (
    SELECT *, true AS harvested FROM harvested
    UNION ALL BY NAME
    SELECT *, false AS harvested FROM creatures ANTI JOIN harvested USING (id)
),
${flat}
SELECT id, harvested, shown AS name, weight / 10 AS weight, height / 10 AS height, bmi, primary_type, game_names FROM flat
