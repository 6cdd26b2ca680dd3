-- Every step of every row of {source} (id, model_version, point) through the trees of its model version.
WITH RECURSIVE steps AS (
    SELECT id, model_version, point, node_id, is_leaf, node_value, feature_index, threshold, left_id, right_id,
        -1 AS credited, 0::DOUBLE AS credit
    FROM {source} JOIN forest_nodes USING (model_version) WHERE node_depth = 0
    UNION ALL
    SELECT id, child.model_version, point, child.node_id, child.is_leaf, child.node_value, child.feature_index,
        child.threshold, child.left_id, child.right_id, steps.feature_index, child.node_value - steps.node_value
    FROM steps JOIN forest_nodes AS child
        ON child.node_id = if(point[steps.feature_index + 1] <= steps.threshold, steps.left_id, steps.right_id)
    WHERE NOT steps.is_leaf
)
SELECT id, model_version, is_leaf, node_value, credited, credit FROM steps
