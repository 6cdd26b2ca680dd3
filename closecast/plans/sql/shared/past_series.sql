-- Each symbol's series as of each of its loads. The symbol and the load together name a series.
WITH usable AS (FROM bar_history WHERE stock_symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(close))
SELECT * REPLACE ({'symbol': stock_symbol, 'as_of': as_of} AS stock_symbol),
    row_number() OVER (PARTITION BY stock_symbol, as_of ORDER BY timestamp) AS row_no
FROM (
    SELECT *, min(loaded_at) OVER (PARTITION BY stock_symbol, timestamp) AS known_at
    FROM usable JOIN (SELECT DISTINCT stock_symbol, loaded_at AS as_of FROM usable) USING (stock_symbol)
    WHERE loaded_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, as_of, timestamp ORDER BY bar_id DESC) = 1
)
