WITH ${landed},
contents AS (SELECT snapshot_epoch, count(*) AS documents, count(DISTINCT id) AS distinct_ids FROM typed GROUP BY ALL),
sizes AS (
    SELECT snapshot_epoch, count(*) AS files, count(*) - count(elements) AS invalid_files,
           sum(strlen(content))::BIGINT AS bytes, max(landed_at) AS last_landed_at
    FROM files
    GROUP BY ALL
)
SELECT snapshot_epoch, files, invalid_files, coalesce(documents, 0) AS documents, coalesce(distinct_ids, 0) AS distinct_ids,
       bytes, last_landed_at, snapshot_epoch = max(snapshot_epoch) OVER () AS is_latest
FROM sizes LEFT JOIN contents USING (snapshot_epoch)
