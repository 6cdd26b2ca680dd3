-- uses: series
SELECT stock_symbol, timestamp, close,
    if(isfinite(bid_price), bid_price, close * 0.985) AS bid_price,
    if(isfinite(ask_price), ask_price, close * 1.015) AS ask_price,
    isfinite(bid_price) IS NOT TRUE AS bid_estimated, isfinite(ask_price) IS NOT TRUE AS ask_estimated
FROM series
