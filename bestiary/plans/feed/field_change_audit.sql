WITH ${feed},
images AS (
    SELECT *, to_json((name, base_experience, height, weight, sprites.front_default, ${game_set}, ${type_pairs}))::VARCHAR AS cleaned
    FROM feed
)
SELECT id, _commit_version,
       coalesce(array_to_string(list_sort([
           field FOR field IN json_keys(before.content)
           IF json_extract(before.content, '$.' || field)::VARCHAR IS DISTINCT FROM json_extract(after.content, '$.' || field)::VARCHAR
       ]), ','), '') AS changed_fields,
       before.cleaned <> after.cleaned AS affects_clean
FROM images AS before JOIN images AS after USING (id, _commit_version)
WHERE before._change_type = 'update_preimage' AND after._change_type = 'update_postimage'
