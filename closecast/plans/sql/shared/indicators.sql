-- The rows of {source}, numbered by row_no within each symbol, with their indicators and label.
SELECT *, 100 - 100 / (1 + avg_gain / (avg_loss + 1e-10)) AS rsi
FROM (
    SELECT *, delta / nullif(close, 0) AS returns,
        if(row_no >= 5, stddev_samp(close) OVER five, 0) AS volatility,
        if(row_no >= 5, avg(close) OVER five, first(close) OVER so_far) AS ma_5,
        if(row_no >= 14, avg(greatest(delta, 0)) OVER fourteen, 0) AS avg_gain,
        if(row_no >= 14, avg(greatest(-delta, 0)) OVER fourteen, 0) AS avg_loss,
        coalesce(lead(close) OVER so_far, if(row_no > 1, close, NULL)) AS label
    FROM (
        SELECT *, coalesce(close - lag(close) OVER (PARTITION BY stock_symbol ORDER BY row_no), 0) AS delta
        FROM {source}
    )
    WINDOW so_far AS (PARTITION BY stock_symbol ORDER BY row_no),
        five AS (PARTITION BY stock_symbol ORDER BY row_no ROWS 4 PRECEDING),
        fourteen AS (PARTITION BY stock_symbol ORDER BY row_no ROWS 13 PRECEDING)
)
