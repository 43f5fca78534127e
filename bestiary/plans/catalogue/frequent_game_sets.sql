WITH RECURSIVE members AS (SELECT id, unnest(${game_set}) AS game FROM creatures),
grown AS (
    SELECT []::VARCHAR[] AS items, list(id) AS ids FROM creatures
    UNION ALL
    SELECT list_append(items, game), list(id)
    FROM (SELECT items, unnest(ids) AS id FROM grown) JOIN members USING (id)
    WHERE game > coalesce(items[-1], '')
    GROUP BY items, game
    HAVING count(*) * 50 >= (SELECT count(*) FROM creatures)
),
frequent AS (SELECT items, len(ids) AS creature_count FROM grown WHERE len(items) > 0)
SELECT array_to_string(items, ',') AS games, len(items)::INT AS set_size, creature_count,
       NOT EXISTS (
           SELECT 1 FROM frequent AS larger WHERE len(larger.items) > len(frequent.items) AND list_has_all(larger.items, frequent.items)
       ) AS is_maximal
FROM frequent
