records AS (SELECT DISTINCT ON (record_id) *, ${content} AS content FROM harvest_docs),
harvests AS (
    SELECT snapshot_epoch, row_number() OVER by_age AS number,
           lag(snapshot_epoch) OVER by_age AS previous_epoch, lead(snapshot_epoch) OVER by_age AS next_epoch
    FROM (SELECT DISTINCT snapshot_epoch FROM harvest_docs)
    WINDOW by_age AS (ORDER BY snapshot_epoch)
),
last_fetches AS (
    SELECT * FROM records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_epoch, id ORDER BY fetched_at DESC, record_id DESC) = 1
),
newest AS (SELECT * FROM last_fetches WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM harvests))
