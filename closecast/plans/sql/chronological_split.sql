-- uses: featured
SELECT stock_symbol, timestamp, row_no, series_rows, split FROM featured
