"""Technical indicators computed as arithmetic over lag and lead price columns.

A single window produces the lag and lead columns, and everything downstream runs in whole-stage codegen. Sliding
aggregates would recompute their frame for every row and indicator, outside codegen. Periods are measured in rows, not
minutes, and include the current row.

Prices are finite, so NaN is used as the sentinel for rows outside a series. It propagates like null but needs no null
checks, which keeps the generated methods small enough for the JVM to JIT-compile.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnan,
    lit,
    nanvl,
    try_divide,
    when,
)

# Indicator periods used by the model, and the epsilon that avoids division by zero in RSI when there are no losses.
MOVING_AVERAGE_PERIOD = 5
VOLATILITY_PERIOD = 5
RSI_PERIOD = 14
RSI_EPSILON = 1e-10

# Number of preceding prices needed to compute a row's indicators.
LOOKBACK = RSI_PERIOD


def relative_strength_index(mean_gain: Column, mean_loss: Column) -> Column:
    """Compute the RSI (0 to 100) from the mean gain and loss. Constant prices give 0."""
    return 100 - 100 / (1 + mean_gain / (mean_loss + RSI_EPSILON))


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or 0})"


def _multiply_sql(count: int, term: str) -> str:
    return term if count == 1 else f"{count} * {term}"


@dataclass(frozen=True)
class WindowStats:
    """Statistics over consecutive rows, as SQL expressions that are NaN if the window starts before the series.

    ``squares`` is the sum of squared deviations from the mean. ``gains`` and ``losses`` sum the per-row price changes.
    """

    rows: int
    mean: str
    squares: str
    gains: str
    losses: str

    MEASURES = ("mean", "squares", "gains", "losses")

    @classmethod
    def joined(cls, windows: Sequence[WindowStats]) -> WindowStats:
        """Merge adjacent windows. Centering on the first mean keeps the variance of constant prices at exactly 0."""
        row_count = sum(stats.rows for stats in windows)
        reference_mean = windows[0].mean
        deltas = [
            (stats.rows, f"({stats.mean} - {reference_mean})") for stats in windows[1:]
        ]
        delta_sum = _sum_sql(_multiply_sql(count, delta) for count, delta in deltas)
        ss_between = _sum_sql(
            _multiply_sql(count, f"{delta} * {delta}") for count, delta in deltas
        )
        ss_within = _sum_sql(stats.squares for stats in windows if stats.rows > 1)
        # Multiplying by the reciprocal avoids the null checks that come with a division.
        return cls(
            row_count,
            mean=f"({reference_mean} + {delta_sum} * {1 / row_count!r}D)",
            squares=f"({ss_within} + {ss_between} - {delta_sum} * {delta_sum} * {1 / row_count!r}D)",
            gains=_sum_sql(stats.gains for stats in windows),
            losses=_sum_sql(stats.losses for stats in windows),
        )

    @classmethod
    def in_columns(cls, row_count: int, prefix: str) -> WindowStats:
        """Build statistics that reference the columns created by :meth:`columns` with ``prefix``."""
        return cls(row_count, *(f"{prefix}_{measure}" for measure in cls.MEASURES))

    def columns(self, prefix: str) -> dict[str, Column]:
        return {
            f"{prefix}_{measure}": expr(getattr(self, measure))
            for measure in self.MEASURES
        }

    def volatility(self) -> Column:
        """Return the sample standard deviation of prices (not returns), or 0 during warm-up."""
        return expr(f"nanvl(sqrt({self.squares} / {self.rows - 1}), 0)")

    def average_gain(self) -> Column:
        """Return the simple average of gains, or 0 during warm-up."""
        return expr(f"nanvl({self.gains} / {self.rows}, 0)")

    def average_loss(self) -> Column:
        """Return the simple average of losses as a positive number, or 0 during warm-up."""
        return expr(f"nanvl({self.losses} / {self.rows}, 0)")

    def rsi(self) -> Column:
        """Return the relative strength index based on simple averages, or 0 during warm-up."""
        return relative_strength_index(self.average_gain(), self.average_loss())


class PriceWindow:
    """A price column with helper columns for its current value, ``lookback`` lags and one lead.

    Helper columns are NaN outside the series. :meth:`neighbours` defines them; the other methods read them.
    """

    def __init__(self, column: str = "close", lookback: int = LOOKBACK):
        self.lookback = lookback
        self.column = column
        self.recent = [f"_{column}_{lag}_ago" for lag in range(lookback + 1)]
        self.following = f"_{column}_next"
        self.helpers = [*self.recent, self.following]

    def neighbours(self, window: WindowSpec) -> dict[str, Column]:
        """Build the lag and lead helper columns over a window that orders each series by time."""
        lags = [*range(self.lookback + 1), -1]
        price = coalesce(self.column, lit(math.nan))
        return {
            name: F.lag(price, lag, math.nan).over(window)
            for name, lag in zip(self.helpers, lags)
        }

    def last(self, row_count: int) -> WindowStats:
        """Return statistics for the trailing ``row_count`` rows, including the current row."""
        prices = self.recent[:row_count]
        # The price change on the first row of a series counts as 0.
        previous_prices = [
            *prices[1:],
            f"nanvl({self.recent[row_count]}, {prices[-1]})",
        ]
        row_stats = [
            WindowStats(
                1,
                price,
                "0",
                f"greatest({price} - {previous}, 0)",
                f"greatest({previous} - {price}, 0)",
            )
            for price, previous in zip(prices, previous_prices)
        ]
        return WindowStats.joined(row_stats)

    def has_rows(self, min_rows: int) -> Column:
        """Check whether the series has at least ``min_rows`` rows up to and including the current row."""
        return ~isnan(self.recent[min_rows - 1])

    def previous(self) -> Column:
        """Return the previous row's price, or the current price on the first row."""
        return nanvl(self.recent[1], self.recent[0])

    def change(self) -> Column:
        """Return the price change from the previous row, or 0 on the first row."""
        return col(self.recent[0]) - self.previous()

    def returns(self) -> Column:
        """Return the price change divided by the *current* price, or null if that price is 0."""
        return try_divide(self.change(), self.recent[0])

    def moving_average(self, period: int = MOVING_AVERAGE_PERIOD) -> Column:
        """Return the simple moving average, or the first price of the series during warm-up."""
        return reduce(
            nanvl, reversed(self.recent[: period - 1]), expr(self.last(period).mean)
        )

    def volatility(self, period: int = VOLATILITY_PERIOD) -> Column:
        return self.last(period).volatility()

    def rsi(self, period: int = RSI_PERIOD) -> Column:
        return self.last(period).rsi()

    def label(self) -> Column:
        """Return the next price, ignoring time gaps. The last row uses its own price; a one-row series gets null."""
        return nanvl(self.following, when(self.has_rows(2), col(self.recent[0])))

    def model_indicators(self) -> dict[str, Column]:
        """Return the four indicators used as model features, keyed by column name."""
        return {
            "returns": self.returns(),
            "volatility": self.volatility(),
            "rsi": self.rsi(),
            "ma_5": self.moving_average(),
        }


CLOSE_WINDOW = PriceWindow()
