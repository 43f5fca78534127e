WITH ${flat_creatures}, ${asked},
passing AS (
    SELECT wanted, count(*) OVER (PARTITION BY wanted) AS passing, games
    FROM (SELECT DISTINCT selection AS wanted FROM asked) JOIN flat ON list_has_all(games, wanted)
)
SELECT coalesce(array_to_string(wanted, ','), '') AS selection, game_name, count(*) AS creature_count, count(*) / passing AS share
FROM (SELECT wanted, passing, unnest(games) AS game_name FROM passing)
WHERE NOT list_contains(wanted, game_name)
GROUP BY wanted, passing, game_name
