WITH ${flat_creatures}, ${asked},
demand AS (SELECT name AS shown, count(*) AS requests FROM asked GROUP BY name)
SELECT shown AS name, id, base_experience, weight / 10 AS weight, height / 10 AS height, sprite, requests,
       id = min(id) OVER (PARTITION BY shown) AS is_first
FROM flat JOIN demand USING (shown)
