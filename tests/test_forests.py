import math
from dataclasses import replace

import numpy as np
import pytest

from closecast.models import trees
from closecast.models.forest import Forest
from closecast.operators.dataset import (
    build_examples,
    get_holdout_rows,
    get_training_rows,
)
from closecast.operators.history import build_bar_series
from closecast.schemas import INPUT_SCHEMAS, TREE_NODE_SCHEMA
from closecast.sources.folders import materialize
from tests.comparing import assert_same_rows
from tests.made_up import MINUTE, START, history_row, make_decision_stump, table


@pytest.fixture(scope="module")
def waves(spark):
    """Return examples built from two learnable sine-wave series at different price levels."""
    specs = [("A", 100, 2000), ("B", 130, 400)]
    bars = [
        (symbol, i, level + 10 * math.sin(i / 20))
        for symbol, level, length in specs
        for i in range(length)
    ]
    rows = [
        history_row(bar_id, symbol, START + i * MINUTE, close)
        for bar_id, (symbol, i, close) in enumerate(bars)
    ]
    return materialize(
        build_examples(
            build_bar_series(table(spark, rows, INPUT_SCHEMAS["bar_history"]))
        )
    )


@pytest.fixture(scope="module")
def scattered(spark):
    """Return examples for three symbols: one spanning many partitions, one with constant labels, one with one row."""
    rng = np.random.default_rng(3)
    points = np.column_stack(
        [
            rng.integers(4, size=60),
            rng.normal(size=60),
            np.ones(60),
            rng.normal(size=60),
        ]
    )
    rows = [("BUSY", *point) for point in points.tolist()]
    rows += [("FLAT", x, x, x, 3.1) for x in (1.0, 2.0, 5.0)] + [
        ("LONE", 1.0, 1.0, 1.0, 3.1)
    ]
    schema = "timestamp timestamp_ntz, stock_symbol string, a double, b double, c double, label double"
    return table(
        spark, [(START + i * MINUTE, *row) for i, row in enumerate(rows)], schema
    ).repartition(7)


@pytest.mark.parametrize("max_broadcast_nodes", [100, 1])
def test_split_routes_threshold_values_left_and_missing_values_right(
    spark, max_broadcast_nodes
):
    nodes = make_decision_stump(feature=0, threshold=2.5, left=-1.0, right=1.0)
    stump = Forest(
        table(spark, nodes, TREE_NODE_SCHEMA),
        ["x"],
        max_broadcast_nodes=max_broadcast_nodes,
    )
    features_df = table(
        spark,
        enumerate([2.5, 2.5, math.nextafter(2.5, 3), None, math.nan]),
        "id int, x double",
    )
    assert_same_rows(
        stump.predict(features_df).drop("x"), enumerate([-1.0, -1.0, 1.0, 1.0, 1.0])
    )
