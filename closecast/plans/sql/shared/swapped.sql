-- uses: points_of_valid_bars, arrivals
SELECT * REPLACE (
    if(arrival_no <= arrivals // 2, (SELECT min(model_version) FROM forest_nodes), model_version) AS model_version
)
FROM points_of_valid_bars JOIN arrivals USING (msg_offset)
