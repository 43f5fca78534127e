WITH ${records},
earlier AS (
    SELECT * FROM (
        SELECT id, 0 AS number, name, base_experience, height, weight, ${content} AS content FROM creatures
        UNION ALL
        SELECT id, number, name, base_experience, height, weight, content
        FROM last_fetches JOIN harvests USING (snapshot_epoch) WHERE next_epoch IS NOT NULL
    )
    QUALIFY number = max(number) OVER (PARTITION BY id)
),
undone AS (
    SELECT id, 'delete' AS _change_type, name, base_experience, height, weight FROM newest ANTI JOIN earlier USING (id)
    UNION ALL
    SELECT id, 'update_preimage', newest.name, newest.base_experience, newest.height, newest.weight
    FROM newest JOIN earlier USING (id) WHERE newest.content <> earlier.content
    UNION ALL
    SELECT id, 'update_postimage', earlier.name, earlier.base_experience, earlier.height, earlier.weight
    FROM newest JOIN earlier USING (id) WHERE newest.content <> earlier.content
)
SELECT id, (SELECT max(number) + 1 FROM harvests) AS _commit_version, * EXCLUDE (id) FROM undone
