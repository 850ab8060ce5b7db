SELECT if(parent_id IS NULL, ancestor_id, list_min(path[list_position(path, parent_id):])) AS root_id,
    parent_id IS NOT NULL AS has_cycle, count(DISTINCT account_id) AS accounts,
    count(trade_id) AS trades, coalesce(sum(net), 0) AS net_total
FROM account_paths
LEFT JOIN trades USING (account_id)
WHERE parent_id IS NULL OR list_contains(path, parent_id)
GROUP BY 1, 2
