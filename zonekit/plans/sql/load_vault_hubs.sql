-- Leaves out hub_key.
SELECT hub, business_key, min(loaded_at) AS loaded_at,
    first(record_source ORDER BY loaded_at, record_source) AS record_source
FROM (SELECT 'account' AS hub, unnest([account_id, parent_id])::VARCHAR AS business_key, loaded_at,
          'crm_accounts' AS record_source
      FROM crm_accounts
      UNION ALL
      SELECT unnest(['account', 'fund', 'trade']),
          unnest([account_id::VARCHAR, ticker, trade_id::VARCHAR]), loaded_at, 'fund_trades'
      FROM trade_records)
WHERE business_key IS NOT NULL
GROUP BY hub, business_key
