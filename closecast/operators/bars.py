"""Imputation, gap filling and resampling for cleaned bars."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    zeroifnull,
)

from closecast.functions.indicators import PriceWindow
from closecast.functions.numbers import finite_or, is_finite
from closecast.functions.times import (
    MINUTES_PER_DAY,
    minute_interval,
    period_index,
    period_start,
    timestamp_from_origin_seconds,
)
from closecast.operators.indicators import with_price_columns
from closecast.operators.series import ChunkedSeries
from closecast.schemas import SYMBOL

# Half the assumed bid-ask spread, as a fraction of the close.
HALF_SPREAD = 0.015
RESAMPLE_MINUTES = (5, 60, MINUTES_PER_DAY)


def impute_quotes(bars: DataFrame, half_spread: float = HALF_SPREAD) -> DataFrame:
    """Impute non-finite bids and asks from the close and flag them. Finite quotes are kept, even if crossed."""
    return bars.withColumns(
        {
            "bid_price": finite_or("bid_price", col("close") * (1 - half_spread)),
            "ask_price": finite_or("ask_price", col("close") * (1 + half_spread)),
            "bid_estimated": ~is_finite("bid_price"),
            "ask_estimated": ~is_finite("ask_price"),
        }
    )


def derive_ohlc_from_closes(closes: ChunkedSeries) -> DataFrame:
    """Derive OHLC bars from closes: open is the previous close, and high and low are the max and min of the two."""
    price_window = PriceWindow(lookback=1)
    with_open = with_price_columns(
        closes, {"open": price_window.previous()}, price_window
    )
    return with_open.withColumns(
        {"high": greatest("open", "close"), "low": least("open", "close")}
    )


def with_gap_after(bars: DataFrame) -> DataFrame:
    """Add ``missing_minutes`` until the symbol's next bar of the same day, and that bar's close as ``close_after``."""
    day_window = Window.partitionBy(SYMBOL, to_date("timestamp")).orderBy("timestamp")
    minute = period_index("timestamp", 60)
    missing_minutes = zeroifnull(lead(minute).over(day_window) - minute - 1)
    return bars.withColumns(
        {
            "missing_minutes": missing_minutes,
            "close_after": lead("close").over(day_window),
        }
    )


def forward_fill_minutes(bars: DataFrame) -> DataFrame:
    """Return one row per minute from each symbol's first to last bar of the day, forward-filling missing closes."""
    exploded = with_gap_after(bars).withColumn(
        "_step", explode(sequence(lit(0), "missing_minutes"))
    )
    return exploded.select(
        SYMBOL,
        (col("timestamp") + col("_step") * minute_interval(1)).alias("timestamp"),
        "close",
        (col("_step") > 0).alias("is_gap"),
        col("timestamp").alias("source_timestamp"),
    )


def _price_aggregates() -> list[Column]:
    return [
        min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "timestamp").alias("close"),
        zeroifnull(F.sum("volume")).alias("volume"),
    ]


def resample(
    bars: DataFrame, interval_minutes: Sequence[int] = RESAMPLE_MINUTES
) -> DataFrame:
    """Resample minute bars to each interval. A missing or non-finite open, high or low falls back to the close.

    Bars are pre-aggregated to the intervals' greatest common divisor, so only that smaller table is exploded.
    """
    imputed = bars.withColumns(
        {name: finite_or(name, col("close")) for name in ("open", "high", "low")}
    )
    pre_aggregated = (
        imputed.groupBy(
            SYMBOL, period_start("timestamp", gcd(*interval_minutes)).alias("_start")
        )
        .agg(*_price_aggregates(), count("*").alias("bars"))
        .withColumnRenamed("_start", "timestamp")
    )

    def build_time_bucket(minutes: int) -> Column:
        start = timestamp_from_origin_seconds(
            period_index("timestamp", 60 * minutes) * (60 * minutes)
        )
        return struct(lit(minutes).alias("interval_minutes"), start.alias("_start"))

    return (
        pre_aggregated.select(
            "*", inline(array(*map(build_time_bucket, interval_minutes)))
        )
        .groupBy(SYMBOL, "interval_minutes", "_start")
        .agg(*_price_aggregates(), F.sum("bars").alias("bars"))
        .withColumnRenamed("_start", "timestamp")
    )


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and day, including the closing quote and mean sentiment."""
    closing_quote = [
        max_by(name, "timestamp").alias(name) for name in ("bid_price", "ask_price")
    ]
    return (
        bars.groupBy(SYMBOL, period_start("timestamp", MINUTES_PER_DAY).alias("_start"))
        .agg(
            *_price_aggregates(),
            *closing_quote,
            avg("market_sentiment").alias("market_sentiment")
        )
        .withColumnRenamed("_start", "timestamp")
    )
