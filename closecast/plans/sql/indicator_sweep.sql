-- uses: featured
SELECT stock_symbol, timestamp, period_bars,
    if(row_no >= period_bars, avg(close) OVER recent, first(close) OVER recent) AS moving_average,
    if(row_no >= period_bars, stddev_samp(close) OVER recent, 0) AS volatility,
    if(row_no >= period_bars,
        100 - 100 / (1 + avg(greatest(delta, 0)) OVER recent / (avg(greatest(-delta, 0)) OVER recent + 1e-10)),
        0) AS rsi
FROM (SELECT *, unnest([5, 14, 60, 200]) AS period_bars FROM featured)
WINDOW recent AS (PARTITION BY stock_symbol, period_bars ORDER BY timestamp ROWS period_bars - 1 PRECEDING)
