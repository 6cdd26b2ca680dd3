-- The last quote before the end of each minute bar of {source}.
SELECT bars.stock_symbol, timestamp, quote_id, quotes.bid_price, quotes.ask_price,
    (epoch_us(timestamp + INTERVAL 1 MINUTE) - epoch_us(ts)) / 1e6 AS quote_age_seconds
FROM {source} AS bars
ASOF LEFT JOIN (
    SELECT * FROM quote_ticks WHERE ts IS NOT NULL AND isfinite(bid_price) AND isfinite(ask_price)
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, ts ORDER BY quote_id DESC) = 1
) AS quotes ON bars.stock_symbol = quotes.stock_symbol AND timestamp + INTERVAL 1 MINUTE > ts
