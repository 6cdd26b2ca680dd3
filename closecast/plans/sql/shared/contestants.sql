-- uses: points_of_examples
SELECT * EXCLUDE (model_version), unnest((SELECT list(DISTINCT model_version) FROM forest_nodes)) AS model_version
FROM points_of_examples WHERE split = 'test'
