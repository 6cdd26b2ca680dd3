SELECT *, price AS close, row_number() OVER (PARTITION BY stock_symbol ORDER BY ts, tick_id) AS row_no
FROM (SELECT DISTINCT * FROM trade_ticks WHERE ts IS NOT NULL AND stock_symbol IS NOT NULL AND isfinite(price))
