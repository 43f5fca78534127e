WITH ${records},
offered AS (
    SELECT id, 0 AS number, name, base_experience, weight, commit_dt, ${content} AS content FROM creatures
    UNION ALL
    SELECT id, number, name, base_experience, weight, to_timestamp(snapshot_epoch), content
    FROM last_fetches JOIN harvests USING (snapshot_epoch)
),
written AS (SELECT * FROM offered QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY number)),
linked AS (
    SELECT *, lag(number) OVER by_id AS before, lead(number) OVER by_id AS after, lead(commit_dt) OVER by_id AS replaced_at
    FROM written
    WINDOW by_id AS (PARTITION BY id ORDER BY number)
)
SELECT id, number AS _commit_version, CASE WHEN before IS NULL THEN 'insert' ELSE 'update_postimage' END AS _change_type,
       commit_dt AS _commit_timestamp, name, base_experience, weight, commit_dt
FROM linked WHERE number > 0
UNION ALL
SELECT id, after, 'update_preimage', replaced_at, name, base_experience, weight, commit_dt FROM linked WHERE after IS NOT NULL
