-- Leaves out fund_key and account_key.
SELECT trade_id, coalesce(strftime(traded_at, '%Y%m%d')::INT, -1) AS date_key, ticker, t.account_id,
    coalesce(NOT is_deleted, false) AS account_known,
    CASE WHEN account_known THEN segment END AS segment,
    CASE WHEN account_known THEN country END AS country,
    units, net
FROM trades t
LEFT JOIN account_changes c ON c.account_id = t.account_id AND changed_at <= traded_at
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY changed_at DESC, change_id DESC) = 1
