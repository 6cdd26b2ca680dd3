-- uses: trades
SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY timestamp) AS row_no
FROM (
    SELECT stock_symbol, date_trunc('hour', ts) AS timestamp, arg_max(price, row_no) AS close FROM trades GROUP BY 1, 2
)
