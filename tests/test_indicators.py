from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from closecast.operators.dataset import (
    get_holdout_rows,
    split_each_series,
    with_indicators_and_label,
)
from closecast.operators.indicators import sweep_indicator_periods, with_indicators
from closecast.operators.series import ChunkedSeries
from closecast.operators.smoothing import compute_smoothed_indicators
from closecast.schemas import INDICATORS
from tests.brute_force import compute_last_bar_indicators
from tests.comparing import assert_same_rows
from tests.made_up import MINUTE, START, make_close_bars

WORKED_EXAMPLE = [
    100,
    102,
    101,
    105,
    107,
    106,
    104,
    108,
    110,
    109,
    111,
    115,
    114,
    112,
    116,
    113,
]
PRICE_PATTERNS = {
    "worked": WORKED_EXAMPLE,
    "flat": [50.1] * 20,
    "rising": range(1, 21),
    "falling": range(20, 0, -1),
    "short": [10, 20, 30],
    "single": [7],
    "zero": [5, 0, 5],
}


@pytest.fixture(scope="module")
def computed(spark):
    return with_indicators_and_label(
        split_each_series(
            ChunkedSeries.on_grid(make_close_bars(spark, **PRICE_PATTERNS))
        )
    )


@pytest.fixture(scope="module")
def column(computed):
    rows = sorted(computed.toArrow().to_pylist(), key=lambda row: row["timestamp"])
    return lambda symbol, name: [
        row[name] for row in rows if row["stock_symbol"] == symbol
    ]


def test_worked_example(column):
    assert column("worked", "returns")[:4] == pytest.approx(
        [0, 0.019608, -0.009901, 0.038095], abs=1e-6
    )
    assert column("worked", "volatility")[3:7] == pytest.approx(
        [0, 2.915476, 2.588436, 2.302173], abs=1e-6
    )
    assert column("worked", "ma_5")[:7] == pytest.approx(
        [100, 100, 100, 100, 103, 104.2, 104.6]
    )
    assert column("worked", "rsi") == pytest.approx(
        [0] * 13 + [71.428571, 75, 66.666667], abs=1e-6
    )
    assert column("worked", "label") == [*WORKED_EXAMPLE[1:], 113]
    assert column("worked", "split") == ["train"] * 12 + ["test"] * 4


def test_constant_closes_give_exact_zeros(column):
    assert {
        *column("flat", "returns"),
        *column("flat", "volatility"),
        *column("flat", "rsi"),
    } == {0}
    assert set(column("flat", "ma_5")) == {50.1}


def test_rsi_bounds_for_monotonic_series(column):
    assert all(99.9999 < value < 100 for value in column("rising", "rsi")[13:])
    assert set(column("falling", "rsi")) == {0}


def test_short_series(column):
    assert column("short", "ma_5") == [10, 10, 10]
    assert column("short", "label") == [20, 30, 30]
    assert column("short", "split") == ["train", "train", "test"]
    assert (column("single", "label"), column("single", "split")) == ([None], ["test"])


def test_zero_close_has_null_return(column):
    assert column("zero", "returns") == [0, None, 1]


PRICES = st.lists(
    st.integers(-50, 100_000).map(lambda cents: cents / 100), min_size=1, max_size=60
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(PRICES, min_size=3, max_size=6),
    st.sampled_from([MINUTE, timedelta(hours=5), timedelta(days=4)]),
)
def test_indicators_have_no_lookahead_or_cross_symbol_leakage(spark, series, step):
    prices_by_symbol = {f"s{i}": prices for i, prices in enumerate(series)}
    expected = [
        (
            symbol,
            START + i * step,
            *compute_last_bar_indicators(prices[: i + 1]).values(),
        )
        for symbol, prices in prices_by_symbol.items()
        for i in range(len(prices))
    ]
    computed = with_indicators(
        ChunkedSeries.on_grid(make_close_bars(spark, step, **prices_by_symbol))
    )
    assert_same_rows(
        computed.select("stock_symbol", "timestamp", *INDICATORS), expected
    )


def test_sweep_recovers_from_outlier_and_supports_arbitrary_periods(spark):
    prices = [10.1, 1e9, *[3.3] * 40, *range(30)]
    periods = (2, 6, 7, 30)
    expected = [
        (
            "a",
            START + i * MINUTE,
            period,
            indicators["ma_5"],
            indicators["volatility"],
            indicators["rsi"],
        )
        for period in periods
        for i in range(len(prices))
        for indicators in [compute_last_bar_indicators(prices[: i + 1], period, period)]
    ]
    assert_same_rows(
        sweep_indicator_periods(
            ChunkedSeries.on_grid(make_close_bars(spark, a=prices)), periods
        ),
        expected,
    )


def test_ema_propagates_outlier_across_blocks(spark):
    prices = [1e200] + [1.0] * 1500
    expected, ema = [], prices[0]
    for i, price in enumerate(prices):
        ema = (price + 2 * ema) / 3
        expected.append((START + i * MINUTE, ema))
    assert_same_rows(
        compute_smoothed_indicators(
            ChunkedSeries.on_grid(make_close_bars(spark, a=prices))
        ).select("timestamp", "ema_5"),
        expected,
    )
