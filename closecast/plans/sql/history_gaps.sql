-- uses: series
SELECT earlier.stock_symbol, earlier.timestamp + INTERVAL 1 MINUTE AS gap_start,
    later.timestamp - INTERVAL 1 MINUTE AS gap_end,
    date_diff('minute', earlier.timestamp, later.timestamp) - 1 AS missing_minutes,
    earlier.close AS close_before, later.close AS close_after
FROM series AS earlier JOIN series AS later ON earlier.stock_symbol = later.stock_symbol
    AND earlier.row_no + 1 = later.row_no
WHERE earlier.timestamp::DATE = later.timestamp::DATE AND missing_minutes > 0
