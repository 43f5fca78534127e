WITH ${flat_creatures}
SELECT shown AS name, count(*) AS creature_count, min(id) AS first_id
FROM flat
WHERE shown IS NOT NULL AND list_has_all(games, ['étoilune', 'windlorn'])
GROUP BY shown
