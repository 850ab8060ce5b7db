SELECT loaded_at::DATE AS load_day, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
    sum(net) AS net_total, count(note) AS note_count,
    coalesce(sum(length(note)), 0)::BIGINT AS note_length
FROM fund_trades
GROUP BY 1
