WITH ${records},
marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY fetched_at, record_id) AS starts
    FROM records WHERE id IS NOT NULL
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY fetched_at, record_id)::BIGINT AS version FROM marked),
firsts AS (SELECT *, count(*) OVER (PARTITION BY id, version) AS observations FROM numbered QUALIFY starts)
SELECT id, version, record_id, name, base_experience, weight, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY version) AS valid_to, observations
FROM firsts
