-- uses: indicators_of_streamed_series
SELECT stock_symbol, indicator, count(*) AS compared, avg(supplied) AS supplied_mean, avg(computed) AS computed_mean,
    avg(abs(supplied - computed)) AS mean_abs_gap
FROM (
    SELECT stock_symbol, unnest(['returns', 'volatility', 'rsi', 'ma_5']) AS indicator,
        unnest(supplied_values) AS supplied, unnest([returns, volatility, rsi, ma_5]) AS computed
    FROM indicators_of_streamed_series WHERE row_no >= 14
)
WHERE computed IS NOT NULL GROUP BY 1, 2
