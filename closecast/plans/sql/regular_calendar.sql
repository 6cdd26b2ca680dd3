-- uses: series
SELECT grid.stock_symbol, grid.timestamp, close, grid.timestamp > series.timestamp AS is_gap,
    series.timestamp AS source_timestamp
FROM (
    SELECT stock_symbol, unnest(generate_series(first_bar, last_bar, INTERVAL 1 MINUTE)) AS timestamp
    FROM (
        SELECT stock_symbol, min(timestamp) AS first_bar, max(timestamp) AS last_bar
        FROM series GROUP BY 1, timestamp::DATE
    )
) AS grid
ASOF JOIN series ON grid.stock_symbol = series.stock_symbol AND grid.timestamp >= series.timestamp
