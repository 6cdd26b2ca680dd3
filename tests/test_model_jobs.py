"""Tests for jobs not fully expressible in SQL: deterministic parts are checked against SQL, the rest by holdout accuracy."""

from collections import defaultdict

import numpy as np
import pytest
from closecast.plans import messages, monitoring, scoring
from closecast.schemas import FEATURES
from tests.brute_force import forest_predictor, compute_last_bar_indicators
from tests.comparing import as_tuples, assert_same_rows, run_sql
from tests.made_up import MINUTE, START, bar_json, write_tables

PRICE_FEATURES = ["open", "high", "low", "bid_price", "ask_price", "ma_5"]


@pytest.fixture(scope="module")
def examples(sample_dir):
    return run_sql(
        sample_dir,
        "-- uses: examples\nSELECT * FROM examples ORDER BY stock_symbol, timestamp",
    ).to_pandas()


@pytest.fixture(scope="module")
def train(examples):
    return examples[examples.split == "train"]


@pytest.fixture(scope="module")
def holdout(examples):
    return examples[examples.split == "test"]


def mae(predicted, actual) -> float:
    return (predicted - actual).abs().mean()


def values(pdf, *columns) -> list:
    return pdf[list(columns)].values.tolist()


@pytest.fixture
def rally_dir(data_root, tmp_path_factory):
    """Sample tables with synthetic bar messages appended at prices far above the historical range."""
    source_dir = data_root / "sf0.001"
    timestamps = [START + i * MINUTE for i in range(800)]
    rally_messages = [
        (10**13 + i, ts, bar_json(ts, "RALLY", 5000.0 + i % 9))
        for i, ts in enumerate(timestamps)
    ]
    return str(
        write_tables(
            source_dir,
            tmp_path_factory.mktemp("rally"),
            {"bar_messages": rally_messages},
        )
    )


def test_multi_step_forecast_matches_iterative_reference(spark, awkward_dir):
    latest_model_query = (
        "SELECT * FROM forest_nodes QUALIFY model_version = max(model_version) OVER ()"
    )
    predict = forest_predictor(run_sql(awkward_dir, latest_model_query).to_pylist())
    bars_query = """-- uses: featured
        SELECT *,
            timestamp = max(timestamp) OVER (PARTITION BY stock_symbol, date_trunc('hour', timestamp)) AS ends_hour
        FROM featured ORDER BY timestamp"""
    closes_by_symbol, expected = defaultdict(list), []
    for bar in run_sql(awkward_dir, bars_query).to_pylist():
        closes_by_symbol[bar["stock_symbol"]].append(bar["close"])
        closes = list(closes_by_symbol[bar["stock_symbol"]])
        for horizon in range(1, 6) if bar["ends_hour"] and bar["complete"] else []:
            price = predict([bar[name] for name in FEATURES])
            prev_close = closes[-1]
            expected.append((bar["stock_symbol"], bar["timestamp"], horizon, price))
            closes.append(price)
            bar |= compute_last_bar_indicators(closes) | {
                "bid_price": 0.985 * price,
                "ask_price": 1.015 * price,
            }
            bar |= {
                "open": prev_close,
                "high": max(prev_close, price),
                "low": min(prev_close, price),
            }
    assert_same_rows(scoring.multi_step_forecast(spark, awkward_dir), expected)


def assert_near_rank(
    estimate: float, sorted_values, quantile: float, tolerance: float
) -> None:
    min_rank = np.floor((quantile - tolerance) * len(sorted_values))
    max_rank = np.ceil((quantile + tolerance) * len(sorted_values)) + 1
    low, high = (
        sorted_values[int(np.clip(rank, 1, len(sorted_values))) - 1]
        for rank in (min_rank, max_rank)
    )
    assert low - 1e-9 <= estimate <= high + 1e-9


def test_approx_error_quantiles(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = """-- uses: outcomes
        SELECT stock_symbol, list_sort(list(100 * abs(forecast_error) / outcome))
        FROM outcomes WHERE outcome > 0 GROUP BY 1"""
    errors_by_symbol = dict(as_tuples(run_sql(data_dir, query)))
    actual = monitoring.approx_error_quantiles(spark, data_dir).collect()
    assert {row.stock_symbol: row.forecasts for row in actual} == {
        symbol: len(errors) for symbol, errors in errors_by_symbol.items()
    }
    for row in actual:
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_near_rank(
                estimate, errors_by_symbol[row.stock_symbol], quantile, 0.005
            )


def test_approx_feed_cardinality(spark, data_root, awkward_dir):
    query = """-- uses: valid_bars
        SELECT day, count(*), count(DISTINCT stock_symbol), count(DISTINCT (stock_symbol, timestamp))
        FROM (SELECT *, broker_time::DATE AS day FROM valid_bars) GROUP BY ROLLUP (day)"""
    for data_dir in (awkward_dir, str(data_root / "sf0.1")):
        expected = {day: counts for day, *counts in as_tuples(run_sql(data_dir, query))}
        actual = messages.approx_feed_cardinality(spark, data_dir).collect()
        assert {(row.scope, row.arrival_day) for row in actual} == {
            ("day" if day else "all", day) for day in expected
        }
        for row in actual:
            assert row.messages == expected[row.arrival_day][0]
            assert [row.symbols, row.bars] == pytest.approx(
                expected[row.arrival_day][1:], rel=0.03
            )
