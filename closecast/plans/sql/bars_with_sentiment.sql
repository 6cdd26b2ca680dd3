-- uses: sentiment_of_series
SELECT * FROM sentiment_of_series
