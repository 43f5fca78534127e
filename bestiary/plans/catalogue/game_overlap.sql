WITH members AS (SELECT game, list(id) AS ids FROM (SELECT id, unnest(${game_set}) AS game FROM creatures) GROUP BY game)
SELECT a.game AS game_a, b.game AS game_b, len(list_intersect(a.ids, b.ids)) AS in_both,
       len(a.ids) - in_both AS only_a, len(b.ids) - in_both AS only_b, in_both / (in_both + only_a + only_b) AS jaccard
FROM members AS a JOIN members AS b ON a.game < b.game
