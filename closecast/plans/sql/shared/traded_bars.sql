-- uses: trades
SELECT stock_symbol, date_trunc('minute', ts) AS timestamp, arg_min(price, row_no) AS open, max(price) AS high,
    min(price) AS low, arg_max(price, row_no) AS close, coalesce(sum(size), 0)::BIGINT AS volume, count(*) AS trades
FROM trades GROUP BY 1, 2
