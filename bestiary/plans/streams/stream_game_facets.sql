WITH ${feed},
remaining AS (SELECT * FROM states QUALIFY ${last_change_first} = 1 AND _change_type <> 'delete'),
entries AS (
    SELECT unnest(${game_set}) AS game_name, true AS is_current FROM remaining
    UNION ALL
    SELECT unnest(${game_set}), false FROM creatures
)
SELECT game_name, count(*) FILTER (is_current) AS creature_count,
       creature_count - count(*) FILTER (NOT is_current) AS change_since_start
FROM entries
GROUP BY game_name
HAVING creature_count > 0
