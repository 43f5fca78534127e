WITH ${records},
written AS (
    SELECT *, lag(content) OVER (PARTITION BY id ORDER BY snapshot_epoch) AS before
    FROM last_fetches JOIN harvests USING (snapshot_epoch)
    QUALIFY content IS DISTINCT FROM before
),
source AS (
    SELECT * FROM written WHERE len(types) > 0 AND len(game_indices) > 0 QUALIFY number = max(number) OVER (PARTITION BY id)
),
${flat}
SELECT id, CASE WHEN before IS NULL THEN 'insert' ELSE 'update_postimage' END AS _change_type,
       number - 1 AS _commit_version, shown AS name, weight, height, game_names
FROM flat
