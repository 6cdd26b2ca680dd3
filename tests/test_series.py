import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, row_number

from closecast.operators.ranks import exact_quantiles, nth_smallest
from closecast.operators.series import CHUNK, ChunkedSeries
from tests.comparing import assert_same_rows
from tests.made_up import SECOND, START, table

ORDER = ["ts", "id"]


@pytest.fixture(scope="module")
def events(spark):
    """Skewed events: most rows belong to one symbol, and most of those share a single timestamp."""
    rng = random.Random(1)
    rows = [
        (
            rng.choices(["HOT", "", "b"], [80, 19, 1])[0],
            START + rng.choice([0, 0, rng.randrange(-99, 99)]) * SECOND,
        )
        for _ in range(4000)
    ]
    rows = [(*row, event_id, rng.gauss(0, 1)) for event_id, row in enumerate(rows)]
    return table(
        spark, rows, "stock_symbol string, ts timestamp_ntz, id bigint, value double"
    )


def test_skewed_timestamp_is_split_into_bounded_chunks(events):
    chunk_sizes_df = (
        ChunkedSeries.of_events(events, ORDER, chunk_rows=100)
        .chunked.groupBy("stock_symbol", CHUNK)
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 300


def test_chunk_count_scales_with_row_count(events):
    chunks = (
        ChunkedSeries.of_events(events, ORDER, chunk_rows=8)
        .chunked.groupBy("stock_symbol", CHUNK)
        .count()
        .collect()
    )
    assert max(chunk["count"] for chunk in chunks) == 8
    assert sum(chunk["count"] for chunk in chunks) == 4000


@pytest.mark.parametrize("chunk_rows", [8, 100, 10**6])
def test_chunked_calculations_match_per_symbol_window(events, chunk_rows):
    def build_columns(window):
        return {
            "far_back": lag("value", 11).over(window),
            "around": F.sum("value").over(window.rowsBetween(-2, 3)),
        }

    series = ChunkedSeries.of_events(events, ORDER, chunk_rows)
    value = col("value")
    symbol_window = Window.partitionBy("stock_symbol").orderBy(*ORDER)
    assert_same_rows(
        series.windowed(build_columns, before=11, after=3).rows,
        events.withColumns(build_columns(symbol_window)),
    )
    for actual_series, expected_col in [
        (series.running_max("found", value), F.max(value).over(symbol_window)),
        (
            series.sum_after_first("found", value),
            F.sum(value).over(symbol_window) - first(value).over(symbol_window),
        ),
        (
            series.numbered().with_columns({"found": col("row_no")}),
            row_number().over(symbol_window),
        ),
    ]:
        assert_same_rows(
            actual_series.rows.select("id", "found"), events.select("id", expected_col)
        )


def test_nth_smallest_over_full_bigint_range(spark):
    numbers = sorted([-(2**63), -5, -5, 0, 7, 7, 7, 8, 2**62, 2**62 + 1, 2**63 - 1])
    df = table(spark, [(number,) for number in [*numbers, None]], "n bigint")
    for rank in (1, 3, 7, 8, 10, 11):
        assert nth_smallest(df, col("n"), lambda count: rank) == numbers[rank - 1]
    assert nth_smallest(df.where("n IS NULL"), col("n"), lambda count: 1) is None


@pytest.mark.parametrize("few_groups", [True, False])
def test_exact_quantiles(spark, few_groups):
    rng = random.Random(2)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 12) for _ in range(997)],
        "narrow": [100 + rng.randrange(50) / 1e6 for _ in range(500)],
        "lone": [0.0],
    }
    rows_with_nulls = [
        (name, value) for name in groups for value in [*groups[name], None]
    ]
    df = table(spark, rows_with_nulls, "name string, value double")
    percentiles = [1, 50, 99, 100]
    expected = [
        (name, percentile, sorted(values)[(len(values) * percentile - 1) // 100])
        for name, values in groups.items()
        for percentile in percentiles
    ]
    assert_same_rows(
        exact_quantiles(df, "name", "value", percentiles, 100, few_groups),
        expected,
        tolerance=0,
    )
