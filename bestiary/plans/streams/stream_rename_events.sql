SELECT DISTINCT id, _commit_version, before.name AS old_name, after.name AS new_name, after._commit_timestamp,
       coalesce(lower(before.name) = lower(after.name), false) AS case_only
FROM creature_changes AS before JOIN creature_changes AS after USING (id, _commit_version)
WHERE before._change_type = 'update_preimage' AND after._change_type = 'update_postimage'
  AND before.name IS DISTINCT FROM after.name
