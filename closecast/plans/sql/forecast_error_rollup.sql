-- uses: outcomes
SELECT ['symbol_day', 'symbol', 'day', 'all'][grouping(stock_symbol, forecast_day) + 1] AS scope, stock_symbol,
    forecast_day,
    count(*) AS forecasts, avg(abs(forecast_error)) AS mae, sqrt(avg(forecast_error ** 2)) AS rmse,
    avg(forecast_error) AS bias, 100 * mae / nullif(avg(outcome), 0) AS mae_pct, avg(abs(naive_error)) AS naive_mae
FROM (SELECT *, bar_time::DATE AS forecast_day FROM outcomes WHERE outcome IS NOT NULL)
GROUP BY CUBE (stock_symbol, forecast_day) HAVING count(*) > 0
