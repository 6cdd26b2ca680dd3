-- uses: series
WITH steps AS (
    SELECT bar.stock_symbol, ln(bar.close / before.close) AS step, bar.row_no <= bar.series_rows * 4 // 5 AS is_early
    FROM series AS bar
    JOIN series AS before
        ON before.stock_symbol = bar.stock_symbol AND before.timestamp = bar.timestamp - INTERVAL 1 MINUTE
    WHERE bar.close > 0 AND before.close > 0
), fits AS (
    SELECT stock_symbol, count(*) AS fit_steps, avg(step) AS mean, stddev_samp(step) AS sigma
    FROM steps WHERE is_early AND abs(step) <= 0.1 GROUP BY ALL HAVING count(*) >= 2
)
SELECT stock_symbol, count(*) FILTER (abs(step) > 0.1) AS jumps, fit_steps,
    count(*) FILTER (NOT is_early AND abs(step) <= 0.1) AS test_steps, mean + sigma * sigma / 2 AS mu, sigma,
    avg((abs(step - mean) > 3 * sigma)::INT) FILTER (NOT is_early AND abs(step) <= 0.1) AS tail_share
FROM steps JOIN fits USING (stock_symbol)
GROUP BY stock_symbol, fit_steps, mean, sigma
