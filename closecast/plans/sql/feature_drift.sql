-- uses: examples, valid_bars
WITH measured AS (
    SELECT arrival_day, feature, round(value::VARCHAR::DECIMAL(38, 18), 6) AS value
    FROM (
        SELECT *, NULL::DATE AS arrival_day FROM examples WHERE split = 'train'
        UNION ALL BY NAME
        SELECT * EXCLUDE (timestamp), broker_time::DATE AS arrival_day FROM valid_bars
    ) UNPIVOT (value FOR feature IN (
        open, high, low, volume, returns, volatility, bid_price, ask_price, rsi, ma_5, market_sentiment
    ))
), edges AS (
    SELECT feature, [ordered[(tenth * len(ordered) + 9) // 10] FOR tenth IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list(value ORDER BY value) AS ordered FROM measured WHERE arrival_day IS NULL GROUP BY feature
    )
), shares AS (
    SELECT feature, arrival_day, bin, count(*) AS messages,
        (count(*) FILTER (bin = own_bin) + 0.5) / (count(*) + 5) AS share
    FROM (
        SELECT feature, arrival_day, len([edge FOR edge IN edges IF edge < value]) AS own_bin, unnest(range(10)) AS bin
        FROM measured JOIN edges USING (feature)
    )
    GROUP BY feature, arrival_day, bin
)
SELECT feature, live.arrival_day, live.messages,
    sum((live.share - trained.share) * ln(live.share / trained.share)) AS psi
FROM shares AS live JOIN shares AS trained USING (feature, bin)
WHERE live.arrival_day IS NOT NULL AND trained.arrival_day IS NULL
GROUP BY ALL
