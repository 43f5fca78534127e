WITH complete AS (
    SELECT id, _commit_version FROM creature_changes
    GROUP BY ALL
    HAVING bool_or(_change_type = 'update_preimage') = bool_or(_change_type = 'update_postimage')
),
sides AS (
    SELECT DISTINCT id, _commit_version, unnest(${game_set}) AS game_name,
           CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 'added' ELSE 'removed' END AS change
    FROM creature_changes JOIN complete USING (id, _commit_version)
)
SELECT * FROM sides QUALIFY count(*) OVER (PARTITION BY id, _commit_version, game_name) = 1
