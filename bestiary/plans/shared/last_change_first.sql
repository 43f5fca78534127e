row_number() OVER (PARTITION BY id ORDER BY _commit_version DESC, _change_type DESC)
