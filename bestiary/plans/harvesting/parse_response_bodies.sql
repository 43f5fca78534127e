WITH objects AS (
    SELECT DISTINCT response_id, id AS requested_id, body, try_cast(body AS JSON) AS doc FROM api_responses WHERE status = 200
),
${typed},
judged AS (
    SELECT *, CASE
        WHEN trim(coalesce(body, ''), ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN id IS NULL THEN 'no_id'
        WHEN id <> requested_id THEN 'wrong_id'
        WHEN (json_type(doc, '$.base_experience') <> 'NULL' AND base_experience IS NULL)
          OR (json_type(doc, '$.height') <> 'NULL' AND height IS NULL)
          OR (json_type(doc, '$.weight') <> 'NULL' AND weight IS NULL) THEN 'mistyped'
        ELSE 'ok' END AS verdict
    FROM typed
)
SELECT response_id, verdict, id AS body_id, name, weight, sprite, type_entries FROM judged WHERE id IS NOT NULL
UNION ALL BY NAME
SELECT response_id, verdict FROM judged WHERE id IS NULL
