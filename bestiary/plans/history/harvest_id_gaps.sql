WITH gaps AS (
    SELECT snapshot_epoch, id + 1 AS first_id, lead(id) OVER (PARTITION BY snapshot_epoch ORDER BY id) - 1 AS last_id
    FROM (SELECT DISTINCT snapshot_epoch, id FROM harvest_docs WHERE id IS NOT NULL)
    QUALIFY first_id <= last_id
)
SELECT snapshot_epoch, first_id, last_id, last_id - first_id + 1 AS missing, count(id) AS stored
FROM gaps LEFT JOIN creatures ON id BETWEEN first_id AND last_id
GROUP BY ALL
