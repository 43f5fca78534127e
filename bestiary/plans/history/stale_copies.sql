WITH ${records},
seen AS (
    SELECT id, 0 AS number, NULL AS snapshot_epoch, NULL AS record_id, ${content} AS content FROM creatures
    UNION ALL
    SELECT id, number, snapshot_epoch, record_id, content FROM last_fetches JOIN harvests USING (snapshot_epoch)
)
SELECT now.snapshot_epoch, now.id, now.record_id, max(before.snapshot_epoch) FILTER (before.content = now.content) AS same_as_epoch
FROM seen AS now JOIN seen AS before ON before.id = now.id AND before.number < now.number
GROUP BY now.snapshot_epoch, now.id, now.record_id
HAVING max(before.number) FILTER (before.content = now.content) < max(before.number)
