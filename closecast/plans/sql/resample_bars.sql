-- uses: series
SELECT stock_symbol, interval_minutes, time_bucket(to_minutes(interval_minutes), timestamp) AS timestamp,
    arg_min(if(isfinite(open), open, close), row_no) AS open, max(if(isfinite(high), high, close)) AS high,
    min(if(isfinite(low), low, close)) AS low, arg_max(close, row_no) AS close,
    coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS bars
FROM (SELECT *, unnest([5, 60, 1440]) AS interval_minutes FROM series)
GROUP BY 1, 2, 3
