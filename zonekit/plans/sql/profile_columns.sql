WITH cells AS (
    SELECT column_name, cell, is_extra,
        CASE WHEN column_name IN ('record_id', 'trade_id', 'revision', 'account_id', 'units', 'price',
                                  'gross', 'fee', 'net') AND isfinite(try_cast(cell AS DOUBLE))
             THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN column_name IN ('traded_at', 'loaded_at') THEN try_cast(cell AS TIMESTAMP) END
            AS moment,
        CASE WHEN column_name IN ('ticker', 'fund_name', 'fund_family', 'family_country',
                                  'asset_class', 'side', 'desk', 'settle_on', 'note', 'legacy_code')
             THEN cell END AS text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fund_trades UNION ALL BY NAME SELECT true AS is_extra)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE is_extra)))
)
SELECT column_name, count(*) - count(is_extra) AS row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    min(number) AS min_number, max(number) AS max_number, avg(number) AS mean_number,
    min(moment) AS min_time, max(moment) AS max_time, min(text) AS min_text, max(text) AS max_text,
    min(length(text))::INT AS min_length, max(length(text))::INT AS max_length
FROM cells
GROUP BY column_name
