WITH ${flat_creatures}
SELECT game_name, count(*) AS creature_count, count(*) FILTER (len(games) = 1) AS exclusive_count
FROM (SELECT games, unnest(games) AS game_name FROM flat)
GROUP BY game_name
