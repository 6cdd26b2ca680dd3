-- uses: valid_predictions
SELECT broker_time::DATE AS batch_day,
    (row_number() OVER (PARTITION BY batch_day ORDER BY msg_offset))::INTEGER AS row_no,
    msg_offset, timestamp, stock_symbol, printf('%.2f', predicted_price) AS predicted_text,
    printf('%.2f', actual_price) AS actual_text
FROM valid_predictions QUALIFY row_no <= 20
