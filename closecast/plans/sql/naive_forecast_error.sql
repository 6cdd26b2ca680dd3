-- uses: featured
SELECT if(grouping(stock_symbol) = 0, 'symbol', 'all') AS scope, stock_symbol, count(*) AS bars,
    avg(label) AS mean_label,
    avg(abs(label - close)) AS mae, 100 * mae / nullif(mean_label, 0) AS mae_pct
FROM featured WHERE split = 'test' AND label IS NOT NULL
GROUP BY ROLLUP (stock_symbol)
