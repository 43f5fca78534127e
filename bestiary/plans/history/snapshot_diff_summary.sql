WITH ${records},
earlier AS (SELECT next_epoch AS snapshot_epoch, id, content AS before FROM last_fetches JOIN harvests USING (snapshot_epoch)),
compared AS (SELECT snapshot_epoch, id, content, before FROM last_fetches FULL JOIN earlier USING (snapshot_epoch, id))
SELECT snapshot_epoch, previous_epoch,
       count(id) FILTER (before IS NULL) AS added, count(id) FILTER (content IS NULL) AS missing,
       count(id) FILTER (content <> before) AS changed, count(id) FILTER (content = before) AS unchanged
FROM harvests LEFT JOIN compared USING (snapshot_epoch)
GROUP BY ALL
