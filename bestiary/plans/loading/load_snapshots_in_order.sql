WITH ${records},
written AS (
    SELECT * FROM last_fetches QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY snapshot_epoch)
)
SELECT id, record_id, name, base_experience, height, weight, to_timestamp(snapshot_epoch) AS commit_dt,
       count(*) OVER (PARTITION BY id) AS writes
FROM written
QUALIFY snapshot_epoch = max(snapshot_epoch) OVER (PARTITION BY id)
