-- uses: examples
SELECT * FROM examples WHERE split = 'test'
