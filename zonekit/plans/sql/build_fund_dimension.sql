-- Leaves out fund_key.
SELECT ticker, arg_max(fund_name, recency) AS fund_name, arg_max(fund_family, recency) AS fund_family,
    arg_max(asset_class, recency) AS asset_class, count(*) AS trades
FROM (SELECT *, row_number() OVER (ORDER BY traded_at NULLS FIRST, record_id) AS recency FROM trades)
WHERE ticker IS NOT NULL
GROUP BY ticker
UNION ALL BY NAME
SELECT count(*) AS trades FROM trades WHERE ticker IS NULL
