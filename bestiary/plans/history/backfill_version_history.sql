WITH ${records},
sides AS (
    SELECT 'new' AS side, record_id, id, name, fetched_at, content FROM records
    UNION ALL
    SELECT 'old', record_id, id, name, fetched_at, content FROM records JOIN harvests USING (snapshot_epoch)
    WHERE next_epoch IS NULL OR landed_at < to_timestamp(next_epoch)
),
starts AS (
    SELECT * FROM sides WHERE id IS NOT NULL
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY side, id ORDER BY fetched_at, record_id)
),
versions AS (SELECT *, lead(fetched_at) OVER (PARTITION BY side, id ORDER BY fetched_at, record_id) AS valid_to FROM starts)
SELECT record_id, id, CASE WHEN count(*) = 2 THEN 'retimed' WHEN min(side) = 'new' THEN 'added' ELSE 'removed' END AS action,
       name, fetched_at AS valid_from,
       min(valid_to) FILTER (side = 'old') AS old_valid_to, min(valid_to) FILTER (side = 'new') AS new_valid_to
FROM versions
GROUP BY record_id, id, name, fetched_at
HAVING count(*) = 1 OR old_valid_to IS DISTINCT FROM new_valid_to
