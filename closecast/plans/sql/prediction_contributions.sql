-- uses: walks_of_points_of_valid_bars
WITH credits AS (
    SELECT id, credited, sum(credit) / sum(count(*) FILTER (is_leaf)) OVER (PARTITION BY id) AS credit
    FROM walks_of_points_of_valid_bars GROUP BY id, credited
), wanted AS (
    SELECT id, stock_symbol, unnest(range(11)) AS credited, unnest([
        'open', 'high', 'low', 'volume', 'returns', 'volatility', 'bid_price', 'ask_price', 'rsi', 'ma_5',
        'market_sentiment'
    ]) AS feature
    FROM points_of_valid_bars
)
SELECT stock_symbol, feature, count(*) AS messages, avg(coalesce(credit, 0)) AS mean_contribution,
    avg(abs(coalesce(credit, 0))) AS mean_abs_contribution
FROM wanted LEFT JOIN credits USING (id, credited) GROUP BY 1, 2
