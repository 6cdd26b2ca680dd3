"""Tests for point-in-time bars (as of first load), using synthetic histories and deliberately invalid rows."""

import math
import random
from datetime import timedelta

import pytest

from closecast.functions.indicators import LOOKBACK
from closecast.operators import point_in_time
from closecast.operators.indicators import with_indicators
from closecast.operators.point_in_time import get_point_in_time_bars
from closecast.schemas import BAR_KEY, INDICATORS, INPUT_SCHEMAS
from tests.brute_force import compute_last_bar_indicators
from tests.comparing import assert_same_rows
from tests.made_up import MINUTE, START, history_row, table

HISTORY_SCHEMA = INPUT_SCHEMAS["bar_history"]
COLUMNS = [*BAR_KEY, "known_at", "bar_id", "close", *INDICATORS]
MARKET_OPEN = START + timedelta(hours=10)


def reference_point_in_time_bars(history):
    """Yield ``COLUMNS`` for each bar, computed from its symbol's full series as of the bar's first load."""
    versions_by_symbol = {}
    for bar_id, bar_time, symbol, _, _, _, close, *_, loaded_at in sorted(history):
        versions_by_symbol.setdefault(symbol, []).append(
            (bar_time, loaded_at, bar_id, close)
        )
    for symbol, versions in versions_by_symbol.items():
        for bar_time in {version[0] for version in versions}:
            known_at = min(
                loaded_at for ts, loaded_at, *_ in versions if ts == bar_time
            )
            snapshot = {
                ts: values
                for ts, loaded_at, *values in versions
                if ts <= bar_time and loaded_at <= known_at
            }
            closes = [snapshot[ts][1] for ts in sorted(snapshot)]
            yield symbol, bar_time, known_at, *snapshot[
                bar_time
            ], *compute_last_bar_indicators(closes).values()


def test_indicators_match_reference_for_any_load_order(spark):
    rng, history = random.Random(3), []
    bar_ids = iter(rng.sample(range(10**6), 10**4))
    load_schedules = {
        "NIGHTLY": lambda day, minute: day,
        "SOME_LATE": lambda day, minute: day + rng.choice([0] * 9 + [1, 3]),
        "SOME_EARLY": lambda day, minute: day - rng.choice([0] * 19 + [2]),
        "LATE_MIDDAY": lambda day, minute: day + 2 * (10 <= minute < 40),
        "LATE_EVENING": lambda day, minute: day + 2 * (minute >= 12 + day),
        "LIVE": lambda day, minute: day * 60 + minute,
        "BACKWARDS": lambda day, minute: -day * 60 - minute // 7,
        "ANYHOW": lambda day, minute: rng.randrange(12),
    }
    for symbol, load_of in load_schedules.items():
        for day, num_bars in enumerate([60, 3, 14, 60, 15, 1, 45]):
            for minute in range(num_bars):
                bar_time = MARKET_OPEN + timedelta(day) + minute * MINUTE
                load = load_of(day, minute)
                for delay in [
                    0,
                    *rng.choices([0, 1, 2, 70], k=rng.choice([0, 0, 0, 1, 2])),
                ]:
                    history.append(
                        history_row(
                            next(bar_ids),
                            symbol,
                            bar_time,
                            rng.uniform(90, 110),
                            load + delay,
                        )
                    )
    assert_same_rows(
        get_point_in_time_bars(table(spark, history, HISTORY_SCHEMA)).select(COLUMNS),
        reference_point_in_time_bars(history),
    )


def test_ignores_duplicate_and_invalid_rows(spark):
    history = [
        history_row(i, "A", START + i * MINUTE, 100.0 + i * 7 % 11, load=i // 8)
        for i in range(30)
    ]
    invalid_rows = [
        history_row(90, None, START, 1.0),
        history_row(91, "A", None, 1.0),
        history_row(92, "A", START, math.nan, load=-1),
        (*history_row(93, "A", START, 1.0)[:-1], None),
        (*history_row(94, "A", START - MINUTE, 1.0)[:-1], None),
    ]
    assert_same_rows(
        get_point_in_time_bars(
            table(spark, history * 2 + invalid_rows, HISTORY_SCHEMA)
        ).select(COLUMNS),
        reference_point_in_time_bars(history),
    )
    assert get_point_in_time_bars(table(spark, [], HISTORY_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "load_of, views_per_bar",
    [
        (lambda day, minute: day + 2 * (minute == 150), 1.2),
        (lambda day, minute: day * 200 + minute, 2 * LOOKBACK + 1),
    ],
    ids=["nightly", "live"],
)
def test_snapshot_row_fan_out_is_bounded(spark, monkeypatch, load_of, views_per_bar):
    captured_series = []
    time_offsets = [(day, minute) for day in range(3) for minute in range(200)]
    history = [
        history_row(
            bar_id,
            "A",
            MARKET_OPEN + timedelta(day) + minute * MINUTE,
            100.0,
            load_of(day, minute),
        )
        for bar_id, (day, minute) in enumerate(time_offsets)
    ]
    monkeypatch.setattr(
        point_in_time,
        "with_indicators",
        lambda bars: captured_series.append(bars) or with_indicators(bars),
    )
    get_point_in_time_bars(table(spark, history, HISTORY_SCHEMA))
    assert captured_series[0].rows.count() <= views_per_bar * len(history)
