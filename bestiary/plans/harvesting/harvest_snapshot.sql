WITH ${requested}, ${tries},
objects AS (
    SELECT snapshot_epoch, requested_id, try_cast(body AS JSON) AS doc
    FROM tries JOIN requested USING (snapshot_epoch, id)
    WHERE try = 1 AND status = 200
),
${typed}
SELECT snapshot_epoch, requested_id, id, name, base_experience, height, weight, game_entries
FROM typed
WHERE json_type(doc) = 'OBJECT'
