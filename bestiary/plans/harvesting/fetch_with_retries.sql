WITH ${requested}, ${tries},
final AS (
    SELECT * FROM tries WHERE try <= 3
    WINDOW one_id AS (PARTITION BY snapshot_epoch, id)
    QUALIFY try = coalesce(min(try) FILTER (NOT failed) OVER one_id, max(try) OVER one_id)
)
SELECT snapshot_epoch, id, 'https://api.creatures.example/v2/creature/' || id AS url,
       coalesce(try, 0)::INT AS tries, response_id, status,
       CASE WHEN try IS NULL THEN 'unanswered' WHEN status = 200 THEN 'ok' WHEN failed THEN 'gave_up' ELSE 'rejected' END AS outcome
FROM requested LEFT JOIN final USING (snapshot_epoch, id)
