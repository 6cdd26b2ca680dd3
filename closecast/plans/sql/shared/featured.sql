-- uses: indicators_of_series
SELECT * REPLACE (volume::DOUBLE AS volume), if(row_no <= series_rows * 4 // 5, 'train', 'test') AS split,
    coalesce(isfinite(open + high + low + volume + returns + bid_price + ask_price + market_sentiment), false)
        AS complete
FROM indicators_of_series
