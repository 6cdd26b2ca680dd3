"""Monitoring jobs for the live system: forecast accuracy, prediction delivery and input drift."""

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import delivery, drift, forecasts
from closecast.operators.dataset import get_training_rows
from closecast.operators.messages import deduplicate_by_bar_time
from closecast.plans import inputs
from closecast.schemas import SYMBOL
from closecast.sources.folders import resolve_output_folder
from closecast.sources.stored import VersionedTable


def _load_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = deduplicate_by_bar_time(
        inputs.load_timestamped_predictions(spark, data_dir)
    )
    return forecasts.get_forecasts_with_outcomes(
        predictions, inputs.bars(spark, data_dir)
    )


def prediction_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each published forecast with the next minute's actual close and the forecast error."""
    predictions = deduplicate_by_bar_time(
        inputs.load_timestamped_predictions(spark, data_dir)
    )
    forecast_columns = [
        "msg_offset",
        SYMBOL,
        "bar_time",
        "predicted_price",
        "actual_price",
    ]
    outcomes = forecasts.with_outcomes(predictions, inputs.bars(spark, data_dir))
    result = outcomes.select(
        *forecast_columns, "target_minute", "outcome", "forecast_error", "naive_error"
    )
    return VersionedTable(resolve_output_folder(spark, output)).replace(result)


def forecast_error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live forecast error and no-change baseline error by symbol and day, by symbol, by day and overall."""
    return forecasts.roll_up_errors(_load_forecast_outcomes(spark, data_dir))


def direction_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directional accuracy of each symbol's forecasts."""
    return forecasts.compute_directional_accuracy(
        _load_forecast_outcomes(spark, data_dir)
    )


def worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's five largest forecast errors."""
    return forecasts.get_largest_errors(_load_forecast_outcomes(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each symbol's percentage error."""
    return forecasts.approximate_error_quantiles(
        _load_forecast_outcomes(spark, data_dir)
    )


def top_predicted_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five symbols with the largest predicted move for each minute."""
    return forecasts.get_largest_predicted_moves(
        inputs.load_timestamped_predictions(spark, data_dir)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading on the published forecasts, reporting profit and maximum drawdown per symbol."""
    return forecasts.backtest(
        inputs.load_timestamped_predictions(spark, data_dir),
        inputs.bars(spark, data_dir),
    )


def scoring_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with missing or duplicate predictions, and predictions without a matching bar."""
    return delivery.find_discrepancies(
        inputs.load_valid_bars(spark, data_dir),
        inputs.load_valid_predictions(spark, data_dir),
    )


def prediction_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly bar-to-prediction latency against the one-second target."""
    return delivery.compute_hourly_latency(
        inputs.load_valid_bars(spark, data_dir),
        inputs.load_valid_predictions(spark, data_dir),
    )


def indicator_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew by comparing producer-supplied indicators with recomputed values."""
    return drift.compare_supplied_indicators(
        inputs.load_timestamped_bars(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of streamed values against training data, per day and feature."""
    training = get_training_rows(inputs.load_labelled_examples(spark, data_dir))
    return drift.compute_psi(training, inputs.load_valid_bars(spark, data_dir))


def training_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streamed symbols unseen in training and closes outside the model's prediction range."""
    training = get_training_rows(inputs.load_labelled_examples(spark, data_dir))
    return drift.compute_label_range_coverage(
        training, inputs.load_valid_bars(spark, data_dir)
    )
