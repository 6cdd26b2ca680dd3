-- uses: decoded_bars
SELECT * EXCLUDE (broker_time, value_bytes, reject_reason) FROM decoded_bars
