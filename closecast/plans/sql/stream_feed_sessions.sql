-- uses: timed_of_valid_bars
WITH flagged AS (
    SELECT stock_symbol, bar_time,
        bar_time > lag(bar_time) OVER (PARTITION BY stock_symbol ORDER BY bar_time) + INTERVAL 5 MINUTE AS starts
    FROM timed_of_valid_bars
)
SELECT stock_symbol, min(bar_time) AS session_start, max(bar_time) AS session_end, count(*) AS messages
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY stock_symbol ORDER BY bar_time) AS run FROM flagged)
GROUP BY stock_symbol, run
