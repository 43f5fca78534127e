tries AS (
    SELECT *, id AS requested_id, status IS NULL OR status = 429 OR status BETWEEN 500 AND 599 AS failed,
           row_number() OVER (PARTITION BY snapshot_epoch, id ORDER BY fetched_at, response_id) AS try
    FROM (SELECT DISTINCT * FROM api_responses)
)
