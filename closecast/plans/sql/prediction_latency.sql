-- uses: deliveries
SELECT arrival_hour, bars, answered, within_target, latencies[(answered + 1) // 2] AS median_ms,
    latencies[(99 * answered + 99) // 100] AS p99_ms, latencies[answered] AS max_ms
FROM (
    SELECT date_trunc('hour', sent_at) AS arrival_hour, count(*) AS bars, count(latency) AS answered,
        count(*) FILTER (latency < 1000) AS within_target, list(latency ORDER BY latency NULLS LAST) AS latencies
    FROM (SELECT sent_at, (epoch_us(scored_at) - epoch_us(sent_at)) / 1000 AS latency FROM deliveries WHERE sent > 0)
    GROUP BY 1
)
