"""Technical indicators for every symbol."""

from pyspark.sql import Column, DataFrame, SparkSession

from closecast.functions.indicators import CLOSE_WINDOW, RSI_PERIOD, PriceWindow
from closecast.functions.times import MINUTES_PER_HOUR
from closecast.operators.feeds import distinct_events, traded_closes
from closecast.operators.history import conform_to_bar_schema
from closecast.operators.indicators import (
    find_rsi_zone_runs,
    sweep_indicator_periods,
    with_indicators,
    with_price_columns,
)
from closecast.operators.regimes import cluster_regimes
from closecast.operators.series import CHUNK_DAYS, ChunkedSeries
from closecast.operators.smoothing import compute_smoothed_indicators
from closecast.plans import inputs
from closecast.schemas import BAR_KEY, INDICATORS, SYMBOL
from closecast.sources.folders import resolve_output_folder
from closecast.sources.stored import VersionedTable
from closecast.sources.tables import read_table


def _closes_with_indicators(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return with_price_columns(inputs.load_series(spark, data_dir), columns).select(
        *BAR_KEY, "close", *columns
    )


def price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in close from the symbol's previous bar; 0 for its first bar."""
    return _closes_with_indicators(spark, data_dir, delta=CLOSE_WINDOW.change())


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return as the model defines it: the change in close divided by the current close."""
    return _closes_with_indicators(spark, data_dir, returns=CLOSE_WINDOW.returns())


def avg_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar average gain and average loss used by RSI."""
    rsi_window = CLOSE_WINDOW.last(RSI_PERIOD)
    return _closes_with_indicators(
        spark,
        data_dir,
        avg_gain=rsi_window.average_gain(),
        avg_loss=rsi_window.average_loss(),
    ).drop("close")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index using simple averages."""
    return _closes_with_indicators(spark, data_dir, rsi=CLOSE_WINDOW.rsi())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling sample standard deviation of the last five closes."""
    return _closes_with_indicators(
        spark, data_dir, volatility=CLOSE_WINDOW.volatility()
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of the last five closes, using the symbol's first close until five are available."""
    return _closes_with_indicators(spark, data_dir, ma_5=CLOSE_WINDOW.moving_average())


def feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every current bar with all four indicators, using the 14-column bar schema."""
    bars = conform_to_bar_schema(with_indicators(inputs.load_series(spark, data_dir)))
    return VersionedTable(resolve_output_folder(spark, output)).replace(bars)


def hourly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw trades to hourly closes and compute the four indicators, skipping hours without trades."""
    closes = traded_closes(read_table(spark, data_dir, "trade_ticks"), MINUTES_PER_HOUR)
    return with_indicators(
        ChunkedSeries.on_grid(closes, chunk_days=CHUNK_DAYS * MINUTES_PER_HOUR)
    )


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four indicators for each deduplicated trade."""
    trades = distinct_events(read_table(spark, data_dir, "trade_ticks"), "tick_id")
    indicators = with_indicators(
        ChunkedSeries.of_events(trades, ["ts", "tick_id"]), PriceWindow("price")
    )
    return indicators.select("tick_id", SYMBOL, "ts", "price", *INDICATORS)


def indicator_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving average, volatility and RSI over 5, 14, 60 and 200 bars, to compare with the default periods."""
    # Longer lookbacks widen the boundary regions, so use larger chunks to keep them a small fraction of the rows.
    return sweep_indicator_periods(
        ChunkedSeries.on_grid(inputs.bars(spark, data_dir), chunk_days=4 * CHUNK_DAYS)
    )


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average and Wilder's RSI for each bar."""
    return compute_smoothed_indicators(inputs.load_series(spark, data_dir))


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars where RSI marks a symbol as overbought or oversold."""
    return find_rsi_zone_runs(inputs.load_series(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bars into four regimes by momentum and volatility, and report each regime's forecast difficulty."""
    return cluster_regimes(inputs.load_series(spark, data_dir))
