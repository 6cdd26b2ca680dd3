-- uses: scores_of_valid_bars, arrivals
SELECT batch_no, count(*) AS messages, ['no_model', 'empty', 'written'][batch_no] AS status,
    count(*) FILTER (batch_no = 3) AS predictions, avg(predicted_price) FILTER (batch_no = 3) AS mean_predicted_price
FROM (
    SELECT CASE WHEN arrival_no <= arrivals // 3 THEN 1 WHEN id IS NULL THEN 2 ELSE 3 END AS batch_no, predicted_price
    FROM arrivals LEFT JOIN scores_of_valid_bars USING (msg_offset)
)
GROUP BY batch_no
