WITH ${requested}, ${tries},
final AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM tries WHERE try <= 3
    WINDOW one_id AS (PARTITION BY snapshot_epoch, id)
    QUALIFY try = coalesce(min(try) FILTER (NOT failed) OVER one_id, max(try) OVER one_id)
),
judged AS (
    SELECT snapshot_epoch, id, CASE
        WHEN try IS NULL THEN 'unanswered'
        WHEN failed THEN 'gave_up'
        WHEN status = 200 AND (doc -> '$.id')::VARCHAR IS DISTINCT FROM id::VARCHAR THEN 'unusable' END AS reason
    FROM requested LEFT JOIN final USING (snapshot_epoch, id)
),
runs AS (
    SELECT *, id - row_number() OVER (PARTITION BY snapshot_epoch ORDER BY id) AS run FROM judged WHERE reason IS NOT NULL
)
SELECT snapshot_epoch, min(id) AS first_id, max(id) AS last_id,
       count(*) FILTER (reason = 'unanswered') AS unanswered,
       count(*) FILTER (reason = 'gave_up') AS gave_up,
       count(*) FILTER (reason = 'unusable') AS unusable
FROM runs
GROUP BY snapshot_epoch, run
