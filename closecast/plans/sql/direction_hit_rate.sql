-- uses: outcomes
SELECT stock_symbol, count(*) AS forecasts,
    count(*) FILTER (predicted_price > actual_price) AS up_calls,
    count(*) FILTER (predicted_price < actual_price) AS down_calls,
    count(*) FILTER (predicted_price > actual_price AND outcome > actual_price) AS up_hits,
    count(*) FILTER (predicted_price < actual_price AND outcome < actual_price) AS down_hits,
    count(*) FILTER (outcome = actual_price) AS flat_moves,
    (up_hits + down_hits) / nullif(up_calls + down_calls, 0) AS hit_rate
FROM outcomes WHERE outcome IS NOT NULL GROUP BY stock_symbol
