SELECT *
FROM trade_records
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY revision DESC, record_id DESC) = 1
