WITH ${asked},
paused AS (
    SELECT *, epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (PARTITION BY session_id ORDER BY requested_at)) AS pause
    FROM asked WHERE session_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY session_id ORDER BY requested_at) AS visit FROM paused
)
SELECT session_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       count(DISTINCT name) AS names, max(len(selection))::INT AS max_games
FROM numbered
GROUP BY session_id, visit
