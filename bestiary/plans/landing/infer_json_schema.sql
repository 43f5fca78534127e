WITH ${landed},
nodes AS (
    SELECT DISTINCT regexp_replace(node.fullkey[3:], '\[[0-9]+\]', '[]', 'g').replace('"', '') AS path,
           node.type.replace('UBIGINT', 'BIGINT') AS kind
    FROM objects, json_tree(doc) AS node
    WHERE node.fullkey <> '$'
),
kinds AS (
    SELECT path, coalesce(list(DISTINCT kind ORDER BY kind) FILTER (kind <> 'NULL'), []) AS seen
    FROM (SELECT * FROM nodes UNION SELECT path || '[]', 'NULL' FROM nodes WHERE kind = 'ARRAY')
    GROUP BY path
),
typed_paths AS (
    SELECT path, CASE seen
        WHEN ['BIGINT'] THEN 'long' WHEN ['DOUBLE'] THEN 'double' WHEN ['BIGINT', 'DOUBLE'] THEN 'double'
        WHEN ['BOOLEAN'] THEN 'boolean' WHEN ['OBJECT'] THEN 'struct' WHEN ['ARRAY'] THEN 'array' ELSE 'string' END AS data_type
    FROM kinds
)
SELECT * FROM typed_paths AS child
WHERE NOT EXISTS (
    SELECT 1 FROM typed_paths AS parent
    WHERE parent.data_type = 'string' AND (child.path ^@ (parent.path || '.') OR child.path ^@ (parent.path || '[]'))
)
