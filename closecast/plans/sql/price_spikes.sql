-- uses: series
SELECT stock_symbol, timestamp, close, local_median, close / local_median - 1 AS deviation
FROM (
    SELECT *, median(close) OVER (
        PARTITION BY stock_symbol ORDER BY timestamp ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
    ) AS local_median
    FROM series
)
WHERE row_no BETWEEN 3 AND series_rows - 2 AND local_median > 0 AND abs(deviation) > 0.1
