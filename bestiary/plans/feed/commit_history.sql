WITH ${feed},
touched AS (
    SELECT _commit_version, max(_commit_timestamp) AS committed_at,
           bool_or(_change_type = 'insert') AS inserted, bool_or(_change_type LIKE 'update%') AS updated,
           bool_or(_change_type = 'delete') AS deleted,
           max(content) FILTER (_change_type = 'update_preimage') = max(content) FILTER (_change_type = 'update_postimage') AS idle
    FROM feed
    GROUP BY id, _commit_version
),
commits AS (
    SELECT _commit_version, max(committed_at) AS _commit_timestamp, count(*) FILTER (inserted) AS inserts,
           count(*) FILTER (updated) AS updates, count(*) FILTER (idle) AS idle_updates, count(*) FILTER (deleted) AS deletes
    FROM touched
    GROUP BY ALL
),
last_states AS (
    SELECT commits._commit_version, first(_change_type ORDER BY states._commit_version DESC, _change_type DESC) AS kind
    FROM commits JOIN states ON states._commit_version <= commits._commit_version
    GROUP BY commits._commit_version, id
),
sizes AS (SELECT _commit_version, count(*) FILTER (kind <> 'delete') AS table_rows FROM last_states GROUP BY ALL)
SELECT * FROM commits JOIN sizes USING (_commit_version)
