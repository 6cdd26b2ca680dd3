-- uses: featured
WITH old_loads AS (
    SELECT loaded_at FROM (SELECT DISTINCT loaded_at FROM bar_history)
    QUALIFY row_number() OVER (ORDER BY loaded_at) <= count(*) OVER () * 3 // 4
), old_bars AS (
    SELECT stock_symbol, timestamp, max(bar_id) AS old_id
    FROM bar_history JOIN old_loads USING (loaded_at) WHERE isfinite(close) GROUP BY ALL
)
SELECT stock_symbol, timestamp, bar_id, close, returns, volatility, rsi, ma_5, label,
    CASE WHEN old_id IS NULL THEN 'inserted' WHEN old_id <> bar_id THEN 'corrected' ELSE 'kept' END AS bar_state
FROM featured LEFT JOIN old_bars USING (stock_symbol, timestamp)
