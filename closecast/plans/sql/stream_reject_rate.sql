-- uses: decoded_bars
SELECT period_start, period_start + INTERVAL 60 MINUTE AS period_end, count(*) AS messages,
    count(reject_reason) AS rejected, rejected / messages AS reject_rate
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, broker_time) - to_minutes(unnest([0, 15, 30, 45])) AS period_start,
        reject_reason
    FROM decoded_bars
)
GROUP BY period_start
