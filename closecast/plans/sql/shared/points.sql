-- The rows of {source} with an id, their features as a list, and the newest model version.
SELECT *, row_number() OVER () AS id, (SELECT max(model_version) FROM forest_nodes) AS model_version,
    [open, high, low, volume, returns, volatility, bid_price, ask_price, rsi, ma_5, market_sentiment] AS point
FROM {source}
