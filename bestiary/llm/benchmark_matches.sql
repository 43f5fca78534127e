WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS number, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, row_number() OVER (), doc_id, text FROM documents
),
terms AS MATERIALIZED (
    SELECT is_item, number, id, term, count(*) AS uses
    FROM (
        SELECT is_item, number, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
),
lengths AS (SELECT number, sum(uses) AS n_terms FROM terms WHERE NOT is_item GROUP BY ALL),
norms AS (SELECT number, 25 + 75 * n_terms * count(*) OVER () // sum(n_terms) OVER () AS norm FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM terms WHERE NOT is_item GROUP BY term
),
scores AS (
    SELECT item.number AS item, item.id AS item_id, document.number, document.id AS doc_id,
           sum(item.uses * weight * (1000000000 * document.uses // (1000 * document.uses + 8 * norm)))::BIGINT AS score
    FROM terms AS item JOIN terms AS document USING (term) JOIN weights USING (term) JOIN norms ON norms.number = document.number
    WHERE item.is_item AND NOT document.is_item
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
