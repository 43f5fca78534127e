WITH ${landed},
contents AS (
    SELECT file_name, count(*) AS documents, count(*) - count(id) AS without_id, list_sort(list_distinct([
        field FOR field IN flatten(list(json_keys(doc)))
        IF field NOT IN ('id', 'name', 'base_experience', 'height', 'weight', 'is_default', 'abilities', 'forms',
                         'game_indices', 'held_items', 'moves', 'past_types', 'species', 'sprites', 'stats', 'types')
    ])) AS unknown
    FROM typed
    GROUP BY file_name
)
SELECT file_name, CASE WHEN files.file_name IS NULL THEN 'ignored' WHEN elements IS NULL THEN 'quarantined' ELSE 'loaded' END AS status,
       coalesce(documents, 0) AS documents, coalesce(without_id, 0) AS without_id,
       coalesce(array_to_string(unknown, ','), '') AS unknown_fields
FROM landing_files LEFT JOIN files USING (file_name) LEFT JOIN contents USING (file_name)
