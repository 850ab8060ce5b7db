WITH RECURSIVE links AS (
    SELECT child.account_id, parent.account_id AS parent_id
    FROM current_accounts child
    LEFT JOIN current_accounts parent ON parent.account_id = child.parent_id
), walk AS (
    SELECT account_id, account_id AS ancestor_id, parent_id, [account_id] AS path FROM links
    UNION ALL
    SELECT walk.account_id, links.account_id, links.parent_id, list_append(path, links.account_id)
    FROM walk JOIN links ON links.account_id = walk.parent_id
    WHERE NOT list_contains(path, links.account_id)
)
SELECT * FROM walk
