WITH ${records},
first_landings AS (SELECT id, snapshot_epoch, min(landed_at) AS landed_at FROM records GROUP BY ALL)
SELECT snapshot_epoch, count(*) AS records, count(*) FILTER (landed_at >= to_timestamp(next_epoch)) AS late,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM first_landings AS newer
           WHERE newer.id = records.id AND newer.snapshot_epoch > records.snapshot_epoch AND newer.landed_at < records.landed_at
       )) AS overtaken,
       max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS max_delay_seconds
FROM records JOIN harvests USING (snapshot_epoch)
GROUP BY snapshot_epoch
