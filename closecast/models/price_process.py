"""Fit a geometric Brownian motion to each symbol's closing prices."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    log,
    stddev_samp,
    try_divide,
    when,
)

from closecast.functions.times import minute_interval
from closecast.operators.dataset import TRAIN, get_holdout_rows, split_each_series
from closecast.operators.joins import salted_join_by_symbol
from closecast.operators.series import ChunkedSeries
from closecast.schemas import SYMBOL
from closecast.sources.folders import materialize

MAX_LOG_RETURN = 0.1
TAIL_SIGMAS = 3


def fit_price_process(
    bars: ChunkedSeries, max_log_return: float = MAX_LOG_RETURN
) -> DataFrame:
    """Estimate per-minute drift ``mu`` and volatility ``sigma`` from one-minute log returns in the training split.

    Returns whose magnitude exceeds ``max_log_return`` are excluded and counted as ``jumps``. ``tail_share`` is the
    fraction of holdout returns more than three sigma from the mean, expected to be 0.27% under the model. A symbol
    needs at least two training returns to be fitted.
    """

    def compute_log_return(window: WindowSpec) -> dict[str, Column]:
        prev_close = lag("close").over(window)
        is_consecutive = lag("timestamp").over(window) + minute_interval(1) == col(
            "timestamp"
        )
        return {
            "step": when(
                is_consecutive & (prev_close > 0), log(try_divide("close", prev_close))
            )
        }

    bars_with_returns = (
        split_each_series(bars.only("close"))
        .windowed(compute_log_return, before=1)
        .rows
    )
    log_returns = materialize(
        bars_with_returns.select(SYMBOL, "timestamp", "split", "step").where(
            "step IS NOT NULL"
        )
    )
    is_jump = F.abs("step") > max_log_return
    train_return = when(~is_jump & (col("split") == TRAIN), col("step"))
    estimates = log_returns.groupBy(SYMBOL).agg(
        count_if(is_jump).alias("jumps"),
        count(train_return).alias("fit_steps"),
        (count_if(~is_jump) - count(train_return)).alias("test_steps"),
        avg(train_return).alias("mean"),
        stddev_samp(train_return).alias("sigma"),
    )
    estimates = materialize(estimates.where("fit_steps >= 2"))
    in_tail = F.abs(col("step") - col("mean")) > TAIL_SIGMAS * col("sigma")
    holdout = salted_join_by_symbol(
        get_holdout_rows(log_returns).where(~is_jump),
        estimates,
        spread_by=["timestamp"],
    )
    tail_shares = holdout.groupBy(SYMBOL).agg(
        avg(in_tail.cast("int")).alias("tail_share")
    )
    count_cols = "jumps", "fit_steps", "test_steps"
    drift_expr = "mean + sigma * sigma / 2 AS mu"
    return estimates.join(tail_shares, SYMBOL, "left").selectExpr(
        SYMBOL, *count_cols, drift_expr, "sigma", "tail_share"
    )
