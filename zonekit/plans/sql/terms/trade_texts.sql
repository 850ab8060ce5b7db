SELECT column_name, cell
FROM (FROM fund_trades UNION ALL BY NAME SELECT NULL AS record_id)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    ticker, fund_name, fund_family, family_country, asset_class, side, desk, settle_on, note,
    legacy_code))
