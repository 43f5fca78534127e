WITH ${landed},
counts AS (
    SELECT snapshot_epoch, member.key AS field, count(*) AS mentions, count(*) FILTER (member.type <> 'NULL') AS non_null,
           dense_rank() OVER (ORDER BY snapshot_epoch) AS number
    FROM typed, json_each(doc) AS member
    WHERE typed.id IS NOT NULL
    GROUP BY snapshot_epoch, member.key
),
snapshots AS (SELECT DISTINCT snapshot_epoch, number FROM counts),
earlier AS (SELECT field, number + 1 AS number, true AS was_there FROM counts)
SELECT snapshots.snapshot_epoch, field, coalesce(mentions, 0) AS mentions, coalesce(non_null, 0) AS non_null,
       CASE WHEN number = 1 THEN 'first' WHEN mentions IS NULL THEN 'dropped' WHEN was_there THEN 'kept' ELSE 'added' END AS status
FROM counts FULL JOIN earlier USING (field, number) JOIN snapshots USING (number)
