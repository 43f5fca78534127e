WITH ${landed},
versions AS (SELECT snapshot_epoch, row_number() OVER (ORDER BY snapshot_epoch) AS version FROM files GROUP BY snapshot_epoch),
writes AS (
    SELECT id, version, file_name, place AS position FROM loaded JOIN versions USING (snapshot_epoch)
    UNION ALL BY NAME
    SELECT id, 0 AS version FROM creatures
)
SELECT * FROM writes QUALIFY version = max(version) OVER (PARTITION BY id)
