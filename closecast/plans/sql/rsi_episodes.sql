-- uses: featured
SELECT stock_symbol, min(timestamp) AS episode_start, max(timestamp) AS episode_end, zone, count(*) AS bars,
    if(zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi
FROM (
    SELECT *, row_no - row_number() OVER (PARTITION BY stock_symbol, zone ORDER BY row_no) AS run
    FROM (
        SELECT *, if(rsi > 70, 'overbought', 'oversold') AS zone
        FROM featured WHERE row_no >= 14 AND (rsi > 70 OR rsi < 30)
    )
)
GROUP BY stock_symbol, zone, run
