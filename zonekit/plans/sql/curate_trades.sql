SELECT trade_id, record_id, account_id, ticker, side, units, net, traded_at::DATE AS trade_date,
    CASE WHEN try_cast(settle_on AS DATE)::VARCHAR = settle_on AND length(settle_on) = 10
         THEN try_cast(settle_on AS DATE) END AS settle_date,
    concat_ws(',',
        CASE WHEN account_id IS NULL OR ticker IS NULL OR traded_at IS NULL THEN 'missing_field' END,
        CASE WHEN side IS NULL OR side NOT IN ('BUY', 'SELL') THEN 'bad_side' END,
        CASE WHEN units IS NULL OR units <= 0 THEN 'bad_units' END,
        CASE WHEN gross IS NULL OR net IS NULL OR net <> gross - coalesce(fee, 0) THEN 'bad_amount' END,
        CASE WHEN settle_date IS NULL OR settle_date < trade_date THEN 'bad_settlement' END)
        AS failed_rules,
    if(failed_rules = '', 'curated', 'rejected') AS status
FROM trades
