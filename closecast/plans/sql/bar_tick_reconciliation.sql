-- uses: series, traded_bars
SELECT stock_symbol, timestamp::DATE AS trade_day, count(series.close + traded.close) AS matched_minutes,
    count(*) - count(traded.close) AS bar_only_minutes, count(*) - count(series.close) AS trade_only_minutes,
    avg(abs(series.close - traded.close)) AS mean_close_gap, max(abs(series.close - traded.close)) AS max_close_gap
FROM series FULL JOIN traded_bars AS traded USING (stock_symbol, timestamp)
GROUP BY 1, 2
