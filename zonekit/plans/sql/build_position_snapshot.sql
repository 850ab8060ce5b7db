SELECT account_id, ticker, snapshot_month,
    count(*) FILTER (trade_month = snapshot_month) AS trades,
    sum(if(trade_month = snapshot_month, signed, 0))::BIGINT AS units_change,
    sum(signed)::BIGINT AS units_held
FROM (SELECT *, strftime(traded_at, '%Y-%m') AS trade_month, if(side = 'BUY', units, -units) AS signed,
          unnest(['2024-01', '2024-02', '2024-03', '2024-04', '2024-05', '2024-06']) AS snapshot_month
      FROM trades
      WHERE account_id IS NOT NULL AND ticker IS NOT NULL AND units > 0 AND side IN ('BUY', 'SELL'))
WHERE trade_month <= snapshot_month
GROUP BY 1, 2, 3
