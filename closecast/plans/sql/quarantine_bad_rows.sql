-- uses: decoded_bars
SELECT msg_offset, broker_time, reject_reason, value_bytes FROM decoded_bars WHERE reject_reason IS NOT NULL
