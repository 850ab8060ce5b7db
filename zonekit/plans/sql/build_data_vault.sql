-- Leaves out hub_key and hash_diff.
SELECT satellite, change_id, account_id, loaded_at FROM satellite_rows
