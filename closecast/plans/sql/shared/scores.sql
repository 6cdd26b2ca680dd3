-- uses: walks_of_points_of_{source}
SELECT *, close AS actual_price
FROM points_of_{source}
JOIN (
    SELECT id, avg(node_value) AS predicted_price FROM walks_of_points_of_{source} WHERE is_leaf GROUP BY id
) USING (id)
