WITH ${landed},
incoming AS (
    SELECT * FROM loaded JOIN loaded_fields USING (snapshot_epoch) WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM files)
),
stored AS (SELECT *, ${content} AS doc FROM creatures),
-- Every non-null value of a document under its path, for the top-level fields that the snapshot has.
leaves AS (
    SELECT side, documents.id, list_sort(list({
        'path': node.fullkey, 'value': CASE WHEN node.type IN ('OBJECT', 'ARRAY') THEN node.type ELSE node.value::VARCHAR END
    })) AS leaves
    FROM (SELECT 'new' AS side, id, doc::VARCHAR AS doc FROM incoming UNION ALL SELECT 'old', id, doc FROM stored) AS documents,
         json_tree(documents.doc) AS node
    WHERE node.fullkey <> '$.id' AND (node.type <> 'NULL' OR node.fullkey LIKE '%]')
      AND (node.fullkey = '$' OR regexp_extract(node.fullkey, '\w+') IN (SELECT unnest(any_value(fields)) FROM incoming))
    GROUP BY ALL
),
compared AS (SELECT id, min(leaves) <> max(leaves) AS differs FROM leaves GROUP BY id)
SELECT id,
       CASE WHEN stored.id IS NULL THEN 'inserted' WHEN incoming.id IS NULL THEN 'retained'
            WHEN differs THEN 'updated' ELSE 'unchanged' END AS action,
       CASE WHEN 'name' IN fields THEN incoming.name ELSE stored.name END AS name,
       CASE WHEN 'base_experience' IN fields THEN incoming.base_experience ELSE stored.base_experience END AS base_experience,
       CASE WHEN 'weight' IN fields THEN incoming.weight ELSE stored.weight END AS weight,
       catch_rate,
       CASE WHEN action IN ('inserted', 'updated') THEN to_timestamp(snapshot_epoch) ELSE commit_dt END AS commit_dt
FROM stored FULL JOIN incoming USING (id) JOIN compared USING (id)
