"""Exponentially smoothed indicators, which depend on every preceding bar.

The recurrence ``y[t] = decay * y[t-1] + term[t]`` can be parallelized as a sum of all terms, each decayed by its age.
Within a block of rows this is a running sum. The contribution of earlier blocks is computed from one total per block.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, expr, least, lit, when

from closecast.functions.indicators import (
    MOVING_AVERAGE_PERIOD,
    RSI_PERIOD,
    PriceWindow,
    relative_strength_index,
)
from closecast.operators.indicators import with_price_columns
from closecast.operators.series import ChunkedSeries
from closecast.schemas import BAR_KEY, SYMBOL

# Small enough to keep decay ** -BLOCK_ROWS well below overflow.
BLOCK_ROWS = 256

# The orders of magnitude that doubles span. Decaying by more than this underflows even the largest double to 0.
_DOUBLE_ORDERS_OF_MAGNITUDE = 632


def compute_smoothed_indicators(
    bars: ChunkedSeries,
    ema_period: int = MOVING_AVERAGE_PERIOD,
    rsi_period: int = RSI_PERIOD,
) -> DataFrame:
    """Compute each bar's exponential moving average (EMA) and RSI with Wilder's smoothing. Periods must be at least 2.

    The EMA is seeded with the first close, and Wilder's averages with simple means of the first ``rsi_period`` changes.
    """
    close, row_no = col("close"), col("row_no")
    ema_decay = 1 - 2 / (ema_period + 1)
    rsi_decay = 1 - 1 / rsi_period
    close_window = PriceWindow(lookback=1)
    changes = with_price_columns(
        bars.only("close").numbered(), {"_move": close_window.change()}, close_window
    )

    # Scale up the initial price changes to offset their decay, so that they are weighted equally in the seed average.
    change_weight = F.pow(rsi_decay, least(row_no - rsi_period, lit(0))) / rsi_period
    terms = changes.select(
        *BAR_KEY,
        row_no,
        when(row_no == 1, close).otherwise(close * (1 - ema_decay)).alias("_ema"),
        (expr("greatest(_move, 0)") * change_weight).alias("_gain"),
        (expr("greatest(-_move, 0)") * change_weight).alias("_loss"),
    )
    sums = compute_decayed_sums(
        terms, {"_ema": ema_decay, "_gain": rsi_decay, "_loss": rsi_decay}
    )
    rsi = when(
        row_no >= rsi_period, relative_strength_index(col("_gain"), col("_loss"))
    ).otherwise(0.0)
    return sums.select(
        *BAR_KEY, col("_ema").alias(f"ema_{ema_period}"), rsi.alias("wilder_rsi")
    )


def compute_decayed_sums(terms: DataFrame, decays: dict[str, float]) -> DataFrame:
    """Replace each column in ``decays`` with ``y[t] = decay * y[t-1] + term[t]``, per symbol in ``row_no`` order."""
    position = col("_place")
    block_key = [SYMBOL, "_block"]
    blocks = terms.withColumns(
        {
            "_block": expr(f"(row_no - 1) div {BLOCK_ROWS}"),
            "_place": (col("row_no") - 1) % BLOCK_ROWS + 1,
        }
    )

    def compute_block_total(name: str, decay: float) -> Column:
        return F.sum(col(name) * F.pow(decay, BLOCK_ROWS - position)).alias(name)

    def compute_carryover(name: str, decay: float) -> Column:
        lookback = (
            math.ceil(_DOUBLE_ORDERS_OF_MAGNITUDE / -math.log10(decay) / BLOCK_ROWS) + 1
        )
        prior_totals = collect_list(name).over(
            Window.partitionBy(SYMBOL).orderBy("_block").rowsBetween(-lookback, -1)
        )
        carryover = aggregate(
            prior_totals, lit(0.0), lambda acc, total: acc * decay**BLOCK_ROWS + total
        )
        return carryover.alias(f"{name}_carried")

    def compute_sum(name: str, decay: float) -> Column:
        running_sum = F.sum(col(name) * F.pow(decay, -position)).over(
            Window.partitionBy(*block_key).orderBy(position)
        )
        return (col(f"{name}_carried") + running_sum) * F.pow(decay, position)

    totals = blocks.groupBy(*block_key).agg(
        *(compute_block_total(*item) for item in decays.items())
    )
    carryovers = totals.select(
        *block_key, *(compute_carryover(*item) for item in decays.items())
    )
    sums = blocks.join(carryovers, block_key, "left").withColumns(
        {name: compute_sum(name, decays[name]) for name in decays}
    )
    return sums.select(terms.columns)
