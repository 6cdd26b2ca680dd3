"""Compute technical indicators over tables of price series."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    first,
    inline,
    lit,
    max_by,
    nanvl,
    struct,
    when,
)

from closecast.functions.indicators import (
    CLOSE_WINDOW,
    RSI_PERIOD,
    PriceWindow,
    WindowStats,
)
from closecast.operators.rows import with_columns_computed_once
from closecast.operators.series import ChunkedSeries
from closecast.schemas import BAR_KEY, SYMBOL

SWEEP_PERIODS = (5, 14, 60, 200)
OVERBOUGHT_THRESHOLD = 70
OVERSOLD_THRESHOLD = 30


def with_price_columns(
    series: ChunkedSeries,
    columns: dict[str, Column],
    prices: PriceWindow = CLOSE_WINDOW,
) -> DataFrame:
    """Add ``columns``, whose expressions are built with the methods of ``prices``."""
    return with_columns_computed_once(
        series.with_neighbours(prices).rows, columns
    ).drop(*prices.helpers)


def with_indicators(
    series: ChunkedSeries, prices: PriceWindow = CLOSE_WINDOW
) -> DataFrame:
    """Add or replace the ``returns``, ``volatility``, ``rsi`` and ``ma_5`` columns."""
    return with_price_columns(series, prices.model_indicators(), prices)


def sweep_indicator_periods(
    bars: ChunkedSeries, periods: Sequence[int] = SWEEP_PERIODS
) -> DataFrame:
    """Compute the moving average, volatility and RSI for each bar and period. Periods must be at least 2 bars.

    Each row first pre-aggregates its trailing block of rows. A long period then combines a few blocks and a short
    remainder, so the cost per row grows with the square root of the longest period.
    """
    block_size = math.isqrt(max(periods)) + 1
    close_window = PriceWindow(lookback=block_size)
    block_stats = WindowStats.in_columns(block_size, "_block")

    def get_block_lags(period: int) -> range:
        return range(period % block_size, period, block_size)

    def build_indicator_struct(period: int) -> Column:
        remainder = (
            [WindowStats.in_columns(period % block_size, f"_rest_{period}")]
            if period % block_size
            else []
        )
        stats = WindowStats.joined(
            [
                WindowStats.in_columns(block_size, f"_block_{lag}")
                for lag in get_block_lags(period)
            ]
            + remainder
        )
        return struct(
            lit(period).alias("period_bars"),
            nanvl(expr(stats.mean), "_first").alias("moving_average"),
            stats.volatility().alias("volatility"),
            stats.rsi().alias("rsi"),
        )

    trailing_cols = close_window.last(block_size).columns("_block")
    for period in periods:
        if period % block_size:
            trailing_cols |= close_window.last(period % block_size).columns(
                f"_rest_{period}"
            )
    lags = sorted({lag for period in periods for lag in get_block_lags(period)})
    lagged_cols = {
        name: F.lag(stat, lag, math.nan)
        for lag in lags
        for name, stat in block_stats.columns(f"_block_{lag}").items()
    }

    def with_block_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = df.withColumns(
            close_window.neighbours(window) | {"_first": first("close").over(window)}
        )
        return df.withColumns(trailing_cols).withColumns(
            {name: col.over(window) for name, col in lagged_cols.items()}
        )

    block_stats_df = bars.over_window(with_block_stats, before=max(periods)).rows
    return block_stats_df.select(
        *BAR_KEY, inline(array(*map(build_indicator_struct, periods)))
    )


def find_rsi_zone_runs(
    bars: ChunkedSeries,
    overbought: float = OVERBOUGHT_THRESHOLD,
    oversold: float = OVERSOLD_THRESHOLD,
) -> DataFrame:
    """Find maximal runs of consecutive bars whose RSI is overbought or oversold. Warm-up bars have no zone."""
    rsi_series = bars.with_neighbours().with_columns(
        {"extreme_rsi": when(CLOSE_WINDOW.has_rows(RSI_PERIOD), CLOSE_WINDOW.rsi())}
    )

    # Initialize each bar as a single-bar episode. `_side` is 1 when overbought, -1 when oversold and 0 otherwise.
    rsi = F.col("extreme_rsi")
    zone_sign = F.col("_side")
    single_bar_episodes = rsi_series.with_columns(
        {
            "_side": when(rsi > overbought, 1).when(rsi < oversold, -1).otherwise(0),
            "episode_end": F.col("timestamp"),
            "bars": lit(1),
        }
    )

    def is_zone_change(window: WindowSpec) -> Column:
        return F.lag(zone_sign).over(window) != zone_sign

    agg_exprs = [
        F.min("timestamp").alias("timestamp"),
        F.max("episode_end").alias("episode_end"),
        F.max(zone_sign).alias("_side"),
        F.sum("bars").alias("bars"),
        max_by(rsi, rsi * zone_sign).alias("extreme_rsi"),
    ]
    episodes = single_bar_episodes.runs_within_chunks(
        is_zone_change, agg_exprs
    ).join_cut_runs(is_zone_change, agg_exprs)
    zone = when(zone_sign > 0, "overbought").otherwise("oversold").alias("zone")
    episode_start = F.col("timestamp").alias("episode_start")
    return episodes.where(zone_sign != 0).select(
        SYMBOL, episode_start, "episode_end", zone, "bars", "extreme_rsi"
    )
