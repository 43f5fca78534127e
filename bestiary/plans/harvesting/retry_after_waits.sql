WITH ${tries},
timed AS (
    SELECT *, (epoch_us(lead(fetched_at) OVER (PARTITION BY snapshot_epoch, id ORDER BY try)) - epoch_us(fetched_at)) / 1e6 AS waited_seconds
    FROM tries
),
headers AS (
    SELECT DISTINCT response_id, trim(retry_after, ' ' || chr(9)) AS text,
           CASE WHEN regexp_full_match(text, '[A-Z][a-z]{2}, \d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d GMT')
                THEN try_strptime(text, '%a, %d %b %Y %H:%M:%S GMT') END AS until
    FROM response_headers
)
SELECT response_id, snapshot_epoch, id, status,
       CASE WHEN regexp_full_match(text, '[0-9]+') THEN try_cast(text AS BIGINT)::DOUBLE
            WHEN until IS NOT NULL THEN greatest((epoch_us(until) - epoch_us(fetched_at)) / 1e6, 0) END AS asked_seconds,
       waited_seconds, coalesce(waited_seconds < asked_seconds, false) AS too_early
FROM timed JOIN headers USING (response_id)
