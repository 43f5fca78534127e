WITH classed AS (
    SELECT DISTINCT *, CASE
        WHEN status IS NULL THEN 'no_answer' WHEN status = 200 THEN 'ok' WHEN status = 404 THEN 'not_found'
        WHEN status = 429 THEN 'throttled' WHEN status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END AS outcome
    FROM api_responses
),
grouped AS (
    SELECT snapshot_epoch, outcome, count(*) AS responses, count(DISTINCT id) AS ids, count(elapsed_ms) AS timed,
           list(elapsed_ms ORDER BY elapsed_ms NULLS LAST) AS times
    FROM classed
    GROUP BY ALL
)
SELECT snapshot_epoch, outcome, responses, ids, responses / sum(responses) OVER (PARTITION BY snapshot_epoch) AS share,
       times[(timed * 50 + 99) // 100] AS p50_ms, times[(timed * 95 + 99) // 100] AS p95_ms
FROM grouped
