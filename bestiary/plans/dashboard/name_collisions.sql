WITH ${flat_creatures}
SELECT shown AS name, count(*) AS creature_count, count(DISTINCT flat.name) AS spellings,
       min(id) AS first_id, max(id) AS last_id, count(DISTINCT species.name) AS species_count
FROM flat
WHERE shown IS NOT NULL
GROUP BY shown
HAVING count(*) > 1
