-- uses: series
WITH versions AS (
    SELECT *, count(*) AS repeats,
        coalesce(stock_symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(close), false) AS usable,
        bar_id IN (SELECT bar_id FROM series) AS is_current
    FROM bar_history GROUP BY ALL
)
SELECT stock_symbol, sum(repeats)::BIGINT AS raw_rows, sum(repeats - 1)::BIGINT AS copies,
    count(*) FILTER (NOT usable) AS unusable, count(*) FILTER (usable AND NOT is_current) AS superseded,
    count(*) FILTER (is_current) AS current_bars, count(*) FILTER (is_current AND close <= 0) AS non_positive_closes,
    count(*) FILTER (is_current AND isfinite(high + low) AND high < low) AS inverted_ranges,
    count(*) FILTER (is_current AND isfinite(bid_price + ask_price) AND bid_price > ask_price) AS crossed_quotes,
    count(*) FILTER (
        is_current AND isfinite(open + high + low + volume + bid_price + ask_price + market_sentiment) IS NOT TRUE
    ) AS missing_inputs
FROM versions GROUP BY stock_symbol
