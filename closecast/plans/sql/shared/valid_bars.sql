-- uses: decoded_bars
SELECT * EXCLUDE (value_bytes, reject_reason) FROM decoded_bars WHERE reject_reason IS NULL
