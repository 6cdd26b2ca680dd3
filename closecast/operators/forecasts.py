"""Evaluation of published forecasts against realized prices.

A *forecast* is the first timestamped prediction message for a symbol and ``bar_time``. Its ``actual_price`` is the
close of the scored bar, not the ground truth. Accuracy is measured against the *outcome*, the next minute's close.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    grouping_id,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sqrt,
    struct,
    to_date,
    when,
    zeroifnull,
)

from closecast.functions.numbers import mean_absolute_error, normalized_mae_percent
from closecast.functions.times import minute_interval, period_start
from closecast.operators.ranks import top_n_per_group
from closecast.operators.rows import max_row_per_key
from closecast.operators.series import CHUNK, ChunkedSeries, preceding_chunks_window
from closecast.schemas import SYMBOL

TOP_N = 5


def target_minute() -> Column:
    """Return the minute whose close a forecast predicts."""
    return period_start("bar_time") + minute_interval(1)


def _direction(price: str) -> Column:
    """Return 1, -1 or 0 when ``price`` is above, below or equal to the scored bar's close, respectively."""
    return (
        when(col(price) > col("actual_price"), 1)
        .when(col(price) < col("actual_price"), -1)
        .otherwise(0)
    )


def get_latest_per_minute(predictions: DataFrame) -> DataFrame:
    """Return the latest forecast per symbol and minute from timestamped predictions, adding ``target_minute``."""
    latest_time_lowest_offset = struct("bar_time", bitwise_not("msg_offset"))
    with_target_minute = predictions.drop("timestamp").withColumn(
        "target_minute", target_minute()
    )
    return max_row_per_key(
        with_target_minute, ["target_minute", SYMBOL], latest_time_lowest_offset
    )


def with_outcomes(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``target_minute``, ``outcome`` and the signed errors of the forecast and the naive no-change baseline.

    The outcome and errors are null if the symbol has no bar at exactly the target minute.
    """
    if "target_minute" not in forecasts.columns:
        forecasts = forecasts.withColumn("target_minute", target_minute())
    closes = bars.select(
        SYMBOL, col("timestamp").alias("target_minute"), col("close").alias("outcome")
    )
    errors = {
        "forecast_error": col("predicted_price") - col("outcome"),
        "naive_error": col("actual_price") - col("outcome"),
    }
    return forecasts.join(closes, [SYMBOL, "target_minute"], "left").withColumns(errors)


def get_forecasts_with_outcomes(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the forecasts that have an outcome. This is the input to the reports below."""
    return with_outcomes(forecasts, bars).where(col("outcome").isNotNull())


def roll_up_errors(outcomes: DataFrame) -> DataFrame:
    """Aggregate errors by symbol and day, by symbol, by day and overall, weighting each forecast equally."""
    scope = lit(["symbol_day", "symbol", "day", "all"])[grouping_id().cast("int")]
    cube = outcomes.withColumn("forecast_day", to_date("bar_time")).cube(
        SYMBOL, "forecast_day"
    )
    return cube.agg(
        scope.alias("scope"),
        count("*").alias("forecasts"),
        mean_absolute_error("predicted_price", "outcome").alias("mae"),
        sqrt(avg(col("forecast_error") * col("forecast_error"))).alias("rmse"),
        avg("forecast_error").alias("bias"),
        normalized_mae_percent("predicted_price", "outcome").alias("mae_pct"),
        mean_absolute_error("actual_price", "outcome").alias("naive_mae"),
    ).select(
        "scope",
        SYMBOL,
        "forecast_day",
        "forecasts",
        "mae",
        "rmse",
        "bias",
        "mae_pct",
        "naive_mae",
    )


def compute_directional_accuracy(outcomes: DataFrame) -> DataFrame:
    """Compute the hit rate of up and down predictions per symbol. An unchanged price is a miss for either."""
    predicted_direction = _direction("predicted_price")
    actual_direction = _direction("outcome")
    counts = outcomes.groupBy(SYMBOL).agg(
        count("*").alias("forecasts"),
        count_if(predicted_direction > 0).alias("up_calls"),
        count_if(predicted_direction < 0).alias("down_calls"),
        count_if((predicted_direction > 0) & (actual_direction > 0)).alias("up_hits"),
        count_if((predicted_direction < 0) & (actual_direction < 0)).alias("down_hits"),
        count_if(actual_direction == 0).alias("flat_moves"),
    )
    return counts.withColumn(
        "hit_rate", expr("try_divide(up_hits + down_hits, up_calls + down_calls)")
    )


def approximate_error_quantiles(outcomes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 absolute percentage error per symbol, with a rank error of ``1 / accuracy``."""
    quantiles = percentile_approx(
        100 * F.abs("forecast_error") / col("outcome"), [0.5, 0.9, 0.99], accuracy
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(["p50", "p90", "p99"])
    ]
    return (
        outcomes.where(col("outcome") > 0)
        .groupBy(SYMBOL)
        .agg(count("*").alias("forecasts"), *quantile_cols)
    )


def get_largest_errors(outcomes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` forecasts per symbol by absolute error, breaking ties by lowest offset."""
    errors = outcomes.withColumn("abs_error", F.abs("forecast_error"))
    top_errors = top_n_per_group(
        errors, SYMBOL, [desc("abs_error"), asc("msg_offset")], n, "error_rank"
    )
    return top_errors.select(
        SYMBOL,
        "error_rank",
        "msg_offset",
        "bar_time",
        "predicted_price",
        "outcome",
        "abs_error",
    )


def get_largest_predicted_moves(predictions: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` symbols per minute by the absolute predicted return of their latest forecast."""
    predicted = col("predicted_price")
    actual = col("actual_price")
    moves = (
        get_latest_per_minute(predictions)
        .where(actual > 0)
        .withColumn("forecast_minute", col("target_minute") - minute_interval(1))
        .withColumn("predicted_move", (predicted - actual) / actual)
    )
    top = top_n_per_group(
        moves,
        "forecast_minute",
        [F.abs("predicted_move").desc(), asc(SYMBOL)],
        n,
        "move_rank",
    )
    return top.select(
        "forecast_minute", "move_rank", SYMBOL, predicted, actual, "predicted_move"
    )


def backtest(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute total return and maximum drawdown per symbol for a one-minute long/short strategy.

    Positions follow each minute's latest forecast, with no transaction costs or compounding. Each chunk of a series
    is summarized from its own cumulative return, and the summaries are then combined in order: a drawdown either
    lies within one chunk or runs from an earlier peak to a chunk's low.
    """
    trades = (
        get_forecasts_with_outcomes(get_latest_per_minute(predictions), bars)
        .where((col("actual_price") > 0) & (col("outcome") > 0))
        .withColumn("position", _direction("predicted_price"))
        .withColumn(
            "gain", col("position") * (col("outcome") / col("actual_price") - 1)
        )
    )
    series = ChunkedSeries.on_grid(trades, "target_minute")
    cum_return, peak = col("level"), col("peak")
    chunk_stats = (
        series.chunked.withColumn("level", F.sum("gain").over(series.within_chunk))
        .withColumn("peak", F.max(cum_return).over(series.within_chunk))
        .withColumn(
            "turns", lag("position").over(series.within_chunk) != col("position")
        )
        .groupBy(SYMBOL, CHUNK)
        .agg(
            count("*").alias("periods"),
            count_if("turns").alias("turns"),
            min_by("position", "target_minute").alias("first_position"),
            max_by("position", "target_minute").alias("last_position"),
            F.sum("gain").alias("gain"),
            F.max(cum_return).alias("high"),
            F.min(cum_return).alias("low"),
            F.max(peak - cum_return).alias("fall"),
        )
    )
    previous_position = lag("last_position", default=0).over(
        Window.partitionBy(SYMBOL).orderBy(CHUNK)
    )
    running_stats = (
        chunk_stats.withColumn(
            "level", zeroifnull(F.sum("gain").over(preceding_chunks_window()))
        )
        .withColumn(
            "peak",
            greatest(
                F.max(cum_return + col("high")).over(preceding_chunks_window()),
                lit(0.0),
            ),
        )
        .withColumn(
            "turns",
            col("turns") + (previous_position != col("first_position")).cast("int"),
        )
    )
    return running_stats.groupBy(SYMBOL).agg(
        F.sum("periods").alias("periods"),
        F.sum("turns").alias("position_changes"),
        F.sum("gain").alias("total_gain"),
        F.max(greatest("fall", peak - (cum_return + col("low")))).alias("max_drawdown"),
    )
