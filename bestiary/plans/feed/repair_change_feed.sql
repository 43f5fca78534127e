WITH ${feed},
commits AS (
    SELECT *, lead(_commit_version) OVER (PARTITION BY id ORDER BY _commit_version) AS next_version
    FROM (SELECT DISTINCT id, _commit_version FROM feed)
),
outcomes AS (
    SELECT id, _commit_version, CASE WHEN _change_type <> 'delete' THEN struct_pack(name, weight, commit_dt, content) END AS new
    FROM states
    QUALIFY _change_type = max(_change_type) OVER (PARTITION BY id, _commit_version)
    UNION ALL
    SELECT lone.id, lone._commit_version, struct_pack(name, weight, commit_dt, content)
    FROM (SELECT * FROM commits ANTI JOIN states USING (id, _commit_version)) AS lone
    JOIN feed ON feed.id = lone.id AND feed._commit_version = next_version AND _change_type = 'update_preimage'
),
steps AS (SELECT *, lag(new) OVER (PARTITION BY id ORDER BY _commit_version) AS old FROM outcomes),
published AS (
    SELECT id, _commit_version, if(old IS NULL, 'insert', 'update_postimage') AS _change_type, new AS image FROM steps WHERE new IS NOT NULL
    UNION ALL
    SELECT id, _commit_version, if(new IS NULL, 'delete', 'update_preimage'), old FROM steps WHERE old IS NOT NULL
)
SELECT id, _commit_version, _change_type, image.name, image.weight, image.commit_dt,
       CASE WHEN feed.content IS NULL THEN 'added' WHEN feed.content <> image.content THEN 'corrected' ELSE 'kept' END AS repair
FROM published LEFT JOIN feed USING (id, _commit_version, _change_type)
WHERE _commit_version > 0
