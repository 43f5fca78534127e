asked AS (
    SELECT DISTINCT request_id, session_id, requested_at, name, list_sort(list_distinct(coalesce(games, []))) AS selection
    FROM lookup_requests
)
