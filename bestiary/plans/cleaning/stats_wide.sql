WITH entries AS (
    SELECT id, entry.stat.name AS stat, entry.base_stat AS value FROM (SELECT id, unnest(stats) AS entry FROM creatures)
    WHERE stat IN ('vigor', 'might', 'guard', 'focus', 'ward', 'pace') AND value IS NOT NULL
)
SELECT id,
       max(value) FILTER (stat = 'vigor') AS vigor, max(value) FILTER (stat = 'might') AS might,
       max(value) FILTER (stat = 'guard') AS guard, max(value) FILTER (stat = 'focus') AS focus,
       max(value) FILTER (stat = 'ward') AS ward, max(value) FILTER (stat = 'pace') AS pace,
       vigor + might + guard + focus + ward + pace AS total, first(stat ORDER BY value DESC, stat) AS best_stat
FROM creatures LEFT JOIN entries USING (id)
GROUP BY id
