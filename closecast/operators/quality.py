"""Data quality checks to run on the bar history before training."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lead,
    max_by,
    sort_array,
    to_date,
    try_divide,
    when,
)

from closecast.functions.numbers import all_finite
from closecast.functions.times import minute_interval
from closecast.operators.bars import with_gap_after
from closecast.operators.feeds import traded_closes
from closecast.operators.history import is_usable_bar
from closecast.operators.series import ChunkedSeries
from closecast.schemas import BAR_KEY, SOURCE_FEATURES, SYMBOL

SPIKE_NEIGHBOURS = 2
SPIKE_TOLERANCE = 0.1


def build_quality_report(history: DataFrame) -> DataFrame:
    """Count each symbol's duplicate, unusable, superseded and current rows, and the current bars failing each check."""
    checks = {
        "non_positive_closes": col("close") <= 0,
        "inverted_ranges": all_finite(["high", "low"]) & (col("high") < col("low")),
        "crossed_quotes": all_finite(["bid_price", "ask_price"])
        & (col("bid_price") > col("ask_price")),
        "missing_inputs": ~all_finite(SOURCE_FEATURES),
    }
    is_usable = col("usable")
    flagged_df = history.withColumns(checks | {"usable": is_usable_bar()})
    version_counts = flagged_df.groupBy(*BAR_KEY, "bar_id", is_usable, *checks).count()
    bar_stats = version_counts.groupBy(*BAR_KEY, is_usable).agg(
        F.sum("count").alias("rows"),
        count("*").alias("versions"),
        *(max_by(check, "bar_id").alias(check) for check in checks),
    )
    return bar_stats.groupBy(SYMBOL).agg(
        F.sum("rows").alias("raw_rows"),
        F.sum(col("rows") - col("versions")).alias("copies"),
        F.sum(when(is_usable, 0).otherwise(col("versions"))).alias("unusable"),
        F.sum(when(is_usable, col("versions") - 1).otherwise(0)).alias("superseded"),
        count_if(is_usable).alias("current_bars"),
        *(count_if(is_usable & col(check)).alias(check) for check in checks),
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing minutes between consecutive bars of the same symbol and day."""
    return (
        with_gap_after(bars)
        .where(col("missing_minutes") > 0)
        .select(
            SYMBOL,
            (col("timestamp") + minute_interval(1)).alias("gap_start"),
            (col("timestamp") + col("missing_minutes") * minute_interval(1)).alias(
                "gap_end"
            ),
            "missing_minutes",
            col("close").alias("close_before"),
            "close_after",
        )
    )


def detect_spikes(
    bars: ChunkedSeries,
    neighbours: int = SPIKE_NEIGHBOURS,
    tolerance: float = SPIKE_TOLERANCE,
) -> DataFrame:
    """Find closes whose relative deviation from the centred rolling median exceeds ``tolerance``.

    The window covers the bar itself and ``neighbours`` bars on either side.
    """

    def collect_window_closes(window: WindowSpec) -> dict[str, Column]:
        offsets = range(-neighbours, neighbours + 1)
        return {
            "_nearby": array(
                *(lead("close", offset).over(window) for offset in offsets)
            )
        }

    # Nulls sort first, so a non-null first element means the window is complete.
    sorted_closes = sort_array("_nearby")
    return (
        bars.windowed(collect_window_closes, before=neighbours, after=neighbours)
        .rows.withColumn(
            "local_median",
            when(sorted_closes[0].isNotNull(), sorted_closes[neighbours]),
        )
        .withColumn("deviation", try_divide("close", "local_median") - 1)
        .where((col("local_median") > 0) & (F.abs("deviation") > tolerance))
        .select(*BAR_KEY, "close", "local_median", "deviation")
    )


def reconcile_with_trades(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Count matched, bar-only and trade-only minutes per symbol and day, and summarize the close price differences."""
    trade_closes = traded_closes(trades).withColumnRenamed("close", "traded_close")
    close_diff = F.abs(col("close") - col("traded_close"))
    return (
        bars.join(trade_closes, list(BAR_KEY), "full")
        .groupBy(SYMBOL, to_date("timestamp").alias("trade_day"))
        .agg(
            count(close_diff).alias("matched_minutes"),
            count_if(col("traded_close").isNull()).alias("bar_only_minutes"),
            count_if(col("close").isNull()).alias("trade_only_minutes"),
            avg(close_diff).alias("mean_close_gap"),
            F.max(close_diff).alias("max_close_gap"),
        )
    )
