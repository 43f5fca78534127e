WITH ${records},
loaded AS (SELECT *, number = max(number) OVER (PARTITION BY id) AS is_last FROM last_fetches JOIN harvests USING (snapshot_epoch)),
listed AS (
    SELECT id, number, is_last, unnest(['species', 'game', 'type', 'ability', 'move']) AS dimension,
           unnest([
               [species.name], [entry.version.name FOR entry IN game_indices], [entry.type.name FOR entry IN types],
               [entry.ability.name FOR entry IN abilities], [entry.move.name FOR entry IN moves]
           ]) AS names
    FROM loaded
),
named AS (SELECT id, number, is_last, dimension, unnest(list_distinct(names)) AS member_name FROM listed),
members AS (
    SELECT dimension, member_name, min(number) - 1 AS first_version,
           row_number() OVER (PARTITION BY dimension ORDER BY min(number), member_name) AS member_key
    FROM named GROUP BY dimension, member_name
)
SELECT id, dimension, member_key, member_name, first_version FROM named JOIN members USING (dimension, member_name) WHERE is_last
