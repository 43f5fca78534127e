WITH ${flat_creatures}, ${asked},
demand AS (SELECT selection AS wanted, count(*) AS requests FROM asked GROUP BY ALL)
SELECT coalesce(array_to_string(wanted, ','), '') AS selection, requests, count(id) AS creature_count,
       count(DISTINCT lower(name)) AS name_count, min(id) AS first_id
FROM demand LEFT JOIN flat ON list_has_all(games, wanted)
GROUP BY ALL
