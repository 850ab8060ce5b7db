SELECT *
FROM account_changes
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_deleted
