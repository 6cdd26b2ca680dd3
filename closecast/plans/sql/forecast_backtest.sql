-- uses: outcomes
WITH latest AS (
    SELECT *, sign(predicted_price - actual_price) AS side FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, target_minute ORDER BY bar_time DESC) = 1
), levels AS (
    SELECT stock_symbol, bar_time, side <> lag(side, 1, 0) OVER so_far AS turns,
        sum(side * (outcome / actual_price - 1)) OVER so_far AS level
    FROM latest WHERE actual_price > 0 AND outcome > 0
    WINDOW so_far AS (PARTITION BY stock_symbol ORDER BY bar_time)
)
SELECT stock_symbol, count(*) AS periods, count(*) FILTER (turns) AS position_changes,
    arg_max(level, bar_time) AS total_gain, max(peak - level) AS max_drawdown
FROM (SELECT *, greatest(0, max(level) OVER (PARTITION BY stock_symbol ORDER BY bar_time)) AS peak FROM levels)
GROUP BY stock_symbol
