WITH ${records},
stored AS (SELECT *, ${content} AS content FROM creatures)
SELECT id, CASE WHEN stored.id IS NULL THEN 'inserted' WHEN stored.content = newest.content THEN 'unchanged' ELSE 'updated' END AS action,
       newest.name, newest.base_experience, newest.weight,
       CASE WHEN action = 'unchanged' THEN commit_dt ELSE to_timestamp(snapshot_epoch) END AS commit_dt
FROM newest LEFT JOIN stored USING (id)
UNION ALL
SELECT id, 'deleted', name, base_experience, weight, commit_dt FROM stored ANTI JOIN newest USING (id)
