-- uses: traded_bars
SELECT * FROM traded_bars
