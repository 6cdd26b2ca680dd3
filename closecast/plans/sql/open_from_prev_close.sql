-- uses: series
SELECT stock_symbol, timestamp, earlier AS open, greatest(earlier, close) AS high, least(earlier, close) AS low, close
FROM (SELECT *, lag(close, 1, close) OVER (PARTITION BY stock_symbol ORDER BY timestamp) AS earlier FROM series)
