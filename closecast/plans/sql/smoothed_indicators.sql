-- uses: featured
WITH RECURSIVE smoothed AS (
    SELECT stock_symbol, timestamp, row_no, close AS ema_5, avg_gain AS gain, avg_loss AS loss
    FROM featured WHERE row_no = 1
    UNION ALL
    SELECT bar.stock_symbol, bar.timestamp, bar.row_no, (close + 2 * ema_5) / 3,
        if(bar.row_no <= 14, avg_gain, (13 * gain + greatest(delta, 0)) / 14),
        if(bar.row_no <= 14, avg_loss, (13 * loss + greatest(-delta, 0)) / 14)
    FROM smoothed JOIN featured AS bar ON bar.stock_symbol = smoothed.stock_symbol AND bar.row_no = smoothed.row_no + 1
)
SELECT stock_symbol, timestamp, ema_5, 100 - 100 / (1 + gain / (loss + 1e-10)) AS wilder_rsi FROM smoothed
