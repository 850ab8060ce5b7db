SELECT traded_at::DATE AS trade_date, ticker, count(*) AS trades,
    count(*) FILTER (revision > 1) AS corrected_trades, sum(units)::BIGINT AS units_total,
    sum(net) AS net_total
FROM trades
GROUP BY 1, 2
