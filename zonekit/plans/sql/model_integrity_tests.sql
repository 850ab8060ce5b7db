SELECT load_month, test_name, count(*) AS rows_tested, count(*) FILTER (fails) AS rows_failed,
    rows_failed = 0 AS passed
FROM (SELECT strftime(loaded_at, '%Y-%m') AS load_month,
          trade_id IS NULL AS trade_id_not_null,
          count(*) OVER (PARTITION BY record_id) > 1 AS record_id_unique,
          EXISTS (FROM fund_trades o WHERE o.trade_id = t.trade_id AND o.revision = t.revision
                                         AND o.record_id <> t.record_id) AS revision_unique,
          coalesce(side NOT IN ('BUY', 'SELL'), false) AS side_accepted,
          account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM current_accounts)
              AS account_exists
      FROM trade_records t)
UNPIVOT (fails FOR test_name IN (COLUMNS(* EXCLUDE load_month)))
GROUP BY load_month, test_name
