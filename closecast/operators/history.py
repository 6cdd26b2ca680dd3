"""Deduplicate vendor deliveries and apply corrections to produce one clean bar series per symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, struct

from closecast.functions.numbers import is_finite
from closecast.functions.times import period_start
from closecast.operators.rows import max_row_per_key
from closecast.operators.series import ChunkedSeries
from closecast.schemas import BAR_KEY, BAR_MESSAGE, INDICATORS, SYMBOL

DEFAULT_SYMBOL = "UNKNOWN"


def is_usable_bar() -> Column:
    """Return a predicate that matches rows with a symbol, a timestamp and a finite close."""
    return col(SYMBOL).isNotNull() & col("timestamp").isNotNull() & is_finite("close")


def latest_versions(bars: DataFrame) -> DataFrame:
    """Keep the row with the highest ``bar_id`` per symbol and timestamp, so a correction replaces the entire bar."""
    return max_row_per_key(bars, BAR_KEY, "bar_id")


def get_current_bars(history: DataFrame) -> DataFrame:
    """Return the latest usable version of each bar. An unusable correction leaves the earlier version in place."""
    return latest_versions(history.where(is_usable_bar()))


def build_bar_series(history: DataFrame) -> ChunkedSeries:
    """Build a time-ordered series of current bars for each symbol."""
    return ChunkedSeries.on_grid(get_current_bars(history))


def merge_streamed_bars(history: DataFrame, streamed_bars: DataFrame) -> DataFrame:
    """Return the current vendor bars, filling missing minutes with streamed bars.

    Within a minute, the streamed bar with the latest ``bar_time`` is used, with ties broken by lowest ``msg_offset``.
    ``origin`` identifies each bar's source, and ``source_id`` is its ``bar_id`` or ``msg_offset``.
    """
    numeric_cols = [
        col(name).cast("double")
        for name in BAR_MESSAGE.numbers
        if name not in INDICATORS
    ]

    def tag_source(
        bars: DataFrame, origin: str, id_col: str, time_col: str, tie_break: Column
    ) -> DataFrame:
        priority = struct(
            lit(origin == "vendor"),
            col(time_col).alias("time"),
            tie_break.alias("tie_break"),
        )
        lineage_cols = lit(origin).alias("origin"), col(id_col).alias("source_id")
        return bars.select(
            *BAR_KEY, *numeric_cols, *lineage_cols, priority.alias("_standing")
        )

    vendor_df = tag_source(
        history.where(is_usable_bar()), "vendor", "bar_id", "timestamp", col("bar_id")
    )
    minute_bars = streamed_bars.withColumn("timestamp", period_start("bar_time"))
    stream_df = tag_source(
        minute_bars, "stream", "msg_offset", "bar_time", bitwise_not("msg_offset")
    )
    return max_row_per_key(vendor_df.union(stream_df), BAR_KEY, "_standing").drop(
        "_standing"
    )


def normalize_history(
    history: DataFrame, default_symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Select the bar columns in order, cast numeric ones to double, fill null symbols and deduplicate versions."""
    numeric_cols = [
        col(name).cast("double")
        for name in BAR_MESSAGE.numbers
        if name not in INDICATORS
    ]
    symbol = coalesce(SYMBOL, lit(default_symbol)).alias(SYMBOL)
    return history.select("bar_id", "timestamp", symbol, *numeric_cols).dropDuplicates(
        ["bar_id", SYMBOL]
    )


def conform_to_bar_schema(bars: DataFrame) -> DataFrame:
    """Select the 14 bar columns in schema order, casting numeric columns to double."""
    return bars.select(
        *BAR_MESSAGE.texts, *(col(name).cast("double") for name in BAR_MESSAGE.numbers)
    )
