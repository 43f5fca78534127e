WITH ${records},
seen AS (
    SELECT id, snapshot_epoch, number, number - lag(number) OVER (PARTITION BY id ORDER BY number) - 1 AS absence
    FROM last_fetches JOIN harvests USING (snapshot_epoch)
)
SELECT id, bool_or(creatures.id IS NOT NULL) AS stored, count(number) AS harvests_seen,
       min(snapshot_epoch) AS first_epoch, max(snapshot_epoch) AS last_epoch,
       (SELECT count(*) FROM harvests) - coalesce(max(number), 0) AS missed_since, coalesce(max(absence), 0) AS longest_absence
FROM creatures FULL JOIN seen USING (id)
GROUP BY id
