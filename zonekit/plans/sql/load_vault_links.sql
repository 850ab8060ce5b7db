-- Leaves out link_key, trade_key, account_key and fund_key.
SELECT trade_id, account_id, ticker, min(loaded_at) AS loaded_at
FROM trade_records
WHERE trade_id IS NOT NULL
GROUP BY ALL
