SELECT account_id, ancestor_id, (len(path) - 1)::INT AS depth, parent_id IS NULL AS is_top
FROM account_paths
