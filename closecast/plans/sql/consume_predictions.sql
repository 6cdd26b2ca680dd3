-- uses: timed_of_valid_predictions
SELECT valid_predictions.*, bar_time FROM valid_predictions LEFT JOIN timed_of_valid_predictions USING (msg_offset)
