SELECT account_id, change_id, parent_id, account_name, segment, country, email, phone, changed_at
FROM current_accounts
