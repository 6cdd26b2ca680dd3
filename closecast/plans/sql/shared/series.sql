-- Each symbol's current bars, numbered in time order.
SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY timestamp) AS row_no,
    count(*) OVER (PARTITION BY stock_symbol) AS series_rows
FROM (
    SELECT * FROM bar_history
    WHERE stock_symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(close)
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, timestamp ORDER BY bar_id DESC) = 1
)
