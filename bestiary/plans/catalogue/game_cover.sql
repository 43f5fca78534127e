WITH RECURSIVE sets AS (SELECT ${game_set} AS games FROM creatures),
steps AS (
    SELECT []::VARCHAR[] AS chosen, 0::BIGINT AS newly_covered
    UNION ALL
    (
        SELECT list_append(chosen, game), count(*)
        FROM (SELECT chosen, unnest(games) AS game FROM steps JOIN sets ON NOT list_has_any(games, chosen))
        GROUP BY chosen, game
        ORDER BY count(*) DESC, game
        LIMIT 1
    )
)
SELECT len(chosen)::INT AS step, chosen[-1] AS game_name, newly_covered,
       sum(newly_covered) OVER (ORDER BY len(chosen))::BIGINT AS total_covered
FROM steps
WHERE len(chosen) > 0
