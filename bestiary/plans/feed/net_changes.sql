WITH ${feed},
earlier AS (SELECT * FROM states WHERE _commit_version <= 20 QUALIFY ${last_change_first} = 1 AND _change_type <> 'delete'),
later AS (SELECT * FROM states WHERE _commit_version <= 40 QUALIFY ${last_change_first} = 1 AND _change_type <> 'delete')
SELECT id, CASE WHEN earlier.id IS NULL THEN 'insert' WHEN later.id IS NULL THEN 'delete' ELSE 'update' END AS net_change,
       earlier.name AS old_name, later.name AS new_name, earlier.weight AS old_weight, later.weight AS new_weight
FROM earlier FULL JOIN later USING (id)
WHERE earlier.content IS DISTINCT FROM later.content
