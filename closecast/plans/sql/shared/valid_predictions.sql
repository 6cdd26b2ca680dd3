-- uses: members_of_prediction_messages
SELECT msg_offset, broker_time,
    any_value(text) FILTER (name = 'timestamp') AS timestamp,
    any_value(text) FILTER (name = 'stock_symbol') AS stock_symbol,
    any_value(number) FILTER (name = 'predicted_price') AS predicted_price,
    any_value(number) FILTER (name = 'actual_price') AS actual_price
FROM prediction_messages JOIN members_of_prediction_messages USING (msg_offset)
GROUP BY msg_offset, broker_time
HAVING timestamp IS NOT NULL AND stock_symbol IS NOT NULL AND isfinite(predicted_price) AND isfinite(actual_price)
