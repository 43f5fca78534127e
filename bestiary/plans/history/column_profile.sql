WITH ${records},
cells AS (
    SELECT snapshot_epoch, member.key AS field, CASE WHEN member.type <> 'NULL' THEN member.value::VARCHAR END AS value,
           CASE member.type WHEN 'ARRAY' THEN json_array_length(member.value) WHEN 'VARCHAR' THEN length(name) END AS length
    FROM records, json_each(content) AS member
)
SELECT snapshot_epoch, field, count(*) AS records, count(*) - count(value) AS null_values,
       count(*) FILTER (length = 0) AS empty_values, count(DISTINCT value) AS distinct_values, max(length)::INT AS max_length
FROM cells
GROUP BY ALL
