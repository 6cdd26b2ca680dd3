-- uses: series
SELECT bar.stock_symbol,
    CASE
        WHEN later.timestamp = bar.timestamp + INTERVAL 1 MINUTE THEN 'next_minute'
        WHEN later.timestamp::DATE = bar.timestamp::DATE THEN 'same_day'
        ELSE 'later_day'
    END AS horizon,
    count(*) AS bars, avg(date_diff('minute', bar.timestamp, later.timestamp)) AS mean_minutes_ahead,
    avg(abs(later.close - bar.close)) AS naive_mae
FROM series AS bar JOIN series AS later ON bar.stock_symbol = later.stock_symbol AND bar.row_no + 1 = later.row_no
GROUP BY 1, 2
