WITH ${tries},
placed AS (SELECT *, to_timestamp((floor(epoch(fetched_at) / 900) - unnest([0, 1, 2, 3])) * 900) AS period_start FROM tries)
SELECT period_start, count(*) AS responses, count(*) FILTER (failed) AS failures, failures / responses AS failure_rate,
       max(elapsed_ms) AS max_elapsed_ms
FROM placed
GROUP BY period_start
