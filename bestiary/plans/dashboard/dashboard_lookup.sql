WITH ${flat_creatures}, ${asked}
SELECT request_id, count(id) OVER (PARTITION BY request_id) AS matches, id, sprite, primary_type, secondary_type
FROM asked LEFT JOIN flat ON shown = asked.name AND list_has_all(games, selection)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id) = 1
