WITH ${flat_creatures}
SELECT game_name, row_number() OVER (PARTITION BY game_name ORDER BY bmi DESC, id)::INT AS place, id, shown AS name, bmi
FROM (SELECT id, shown, bmi, unnest(games) AS game_name FROM flat WHERE bmi IS NOT NULL)
QUALIFY place <= 10
