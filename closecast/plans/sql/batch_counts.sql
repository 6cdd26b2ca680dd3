-- uses: decoded_bars
SELECT row_number() OVER (ORDER BY batch_day) AS batch_no, batch_day, count(*) AS messages,
    count(*) - count(reject_reason) AS predictions, count(reject_reason) AS rejected
FROM (SELECT broker_time::DATE AS batch_day, reject_reason FROM decoded_bars) GROUP BY batch_day
