-- uses: valid_bars
SELECT * EXCLUDE (broker_time) FROM valid_bars
QUALIFY row_number() OVER (PARTITION BY stock_symbol, timestamp ORDER BY msg_offset) = 1
