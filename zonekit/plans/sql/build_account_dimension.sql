WITH counted AS (
    SELECT *,
        if(is_deleted, 'deleted', to_json([account_name, segment, country])::VARCHAR) AS state
    FROM account_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY account_id, changed_at)
), turns AS (
    SELECT *
    FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY changed_at)
)
SELECT account_id, (count(*) FILTER (NOT is_deleted) OVER w)::INT AS version_no,
    account_name, segment, country, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
    valid_to IS NULL AS is_current
FROM turns
WINDOW w AS (PARTITION BY account_id ORDER BY changed_at)
QUALIFY NOT is_deleted
