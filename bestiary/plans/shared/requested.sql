requested AS (SELECT DISTINCT snapshot_epoch, unnest(generate_series(first_id, last_id)) AS id FROM harvest_ranges)
