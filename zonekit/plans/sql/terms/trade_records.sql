SELECT * REPLACE (nullif(upper(trim(ticker, ' ')), '') AS ticker,
                  nullif(upper(trim(side, ' ')), '') AS side)
FROM fund_trades
