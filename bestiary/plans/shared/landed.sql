files AS (
    SELECT *, split_part(file_name, '_', 1)::BIGINT AS snapshot_epoch,
           CASE json_type(try_cast(content AS JSON))
                WHEN 'ARRAY' THEN json_extract(content, '$[*]') WHEN 'OBJECT' THEN [content::JSON] END AS elements
    FROM landing_files
    WHERE regexp_full_match(file_name, '[0-9]+_[0-9]+\.json')
),
objects AS (
    SELECT *
    FROM (SELECT file_name, snapshot_epoch, unnest(elements) AS doc, generate_subscripts(elements, 1) AS place FROM files)
    WHERE json_type(doc) = 'OBJECT'
),
${typed},
loaded AS (
    SELECT * FROM typed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_epoch, id ORDER BY file_name DESC, place DESC) = 1
),
loaded_fields AS (
    SELECT snapshot_epoch, list(DISTINCT field) AS fields
    FROM (SELECT snapshot_epoch, unnest(json_keys(doc)) AS field FROM loaded)
    GROUP BY ALL
)
