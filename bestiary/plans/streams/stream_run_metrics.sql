WITH runs AS (SELECT snapshot_epoch, count(*) AS input_rows FROM harvest_docs GROUP BY ALL UNION ALL SELECT NULL, 0)
SELECT row_number() OVER in_order::INT AS run, snapshot_epoch, input_rows, sum(input_rows) OVER in_order::BIGINT AS table_rows
FROM runs
WINDOW in_order AS (ORDER BY snapshot_epoch NULLS LAST)
