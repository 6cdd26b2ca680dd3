-- uses: examples, valid_bars
WITH ranges AS (
    SELECT stock_symbol, count(*) AS size, min(label) AS label_min, max(label) AS label_max
    FROM examples WHERE split = 'train' GROUP BY stock_symbol
)
SELECT stock_symbol, count(*) AS messages, coalesce(size, 0) AS training_rows, label_min, label_max,
    sum((close < label_min OR close > label_max)::INTEGER)::BIGINT AS outside_own_range,
    sum((
        close < (SELECT min(label_min) FROM ranges) OR close > (SELECT max(label_max) FROM ranges)
    )::INTEGER)::BIGINT AS outside_model_range
FROM valid_bars LEFT JOIN ranges USING (stock_symbol)
GROUP BY stock_symbol, size, label_min, label_max
