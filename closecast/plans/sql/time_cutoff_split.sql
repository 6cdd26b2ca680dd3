-- uses: series
SELECT stock_symbol, timestamp, cutoff, if(timestamp < cutoff, 'train', 'test') AS split,
    coalesce(timestamp < cutoff
        AND lead(timestamp) OVER (PARTITION BY stock_symbol ORDER BY timestamp) >= cutoff, false)
        AS label_crosses
FROM (
    SELECT *, (
        SELECT timestamp FROM series QUALIFY row_number() OVER (ORDER BY timestamp) = count(*) OVER () * 4 // 5 + 1
    ) AS cutoff
    FROM series
)
