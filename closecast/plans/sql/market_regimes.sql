-- uses: featured
WITH RECURSIVE bars AS (
    SELECT row_number() OVER () AS id, rsi / 100 AS x, least(1, 100 * volatility / close) AS y,
        abs(label - close) AS miss
    FROM featured WHERE row_no >= 14 AND close > 0
), centres(step, regime, centre_x, centre_y, bars, naive_mae) AS (
    SELECT 0, unnest([1, 2, 3, 4]), unnest([0.25, 0.75, 0.25, 0.75])::DOUBLE, unnest([0.1, 0.1, 0.5, 0.5])::DOUBLE,
        0::BIGINT, NULL::DOUBLE
    UNION ALL
    SELECT step + 1, regime, coalesce(avg(x), centre_x), coalesce(avg(y), centre_y), count(x), avg(miss)
    FROM centres LEFT JOIN (
        SELECT regime, x, y, miss FROM bars, centres
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY (x - centre_x) ** 2 + (y - centre_y) ** 2, regime) = 1
    ) USING (regime)
    WHERE step <= 10 GROUP BY step, regime, centre_x, centre_y
)
SELECT regime, moved.centre_x, moved.centre_y, assigned.bars, assigned.naive_mae
FROM centres AS moved JOIN centres AS assigned USING (regime) WHERE moved.step = 10 AND assigned.step = 11
