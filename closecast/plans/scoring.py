"""Batch scoring jobs that use the stored random forest models."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when

from closecast.models import scoring
from closecast.operators.dataset import (
    get_holdout_rows,
    is_complete,
    with_indicators_and_label,
)
from closecast.operators.indicators import with_indicators
from closecast.operators.messages import filter_accepted, decode
from closecast.operators.point_in_time import get_point_in_time_bars
from closecast.plans import inputs
from closecast.schemas import (
    BAR_KEY,
    BAR_MESSAGE,
    INDICATORS,
    PREDICTION_MESSAGE,
    SYMBOL,
)
from closecast.sources.folders import resolve_output_folder
from closecast.sources.stored import VersionedTable
from closecast.sources.tables import read_table

log = logging.getLogger(__name__)


def score_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Batch-score archived bar messages as the streaming scorer would, and log how many were skipped as invalid."""
    decoded_df = decode(read_table(spark, data_dir, "bar_messages"), BAR_MESSAGE)
    observation = Observation()
    valid_df = filter_accepted(
        decoded_df.observe(
            observation,
            count("*").alias("messages"),
            count("reject_reason").alias("skipped"),
        )
    )
    scored_df = scoring.score(valid_df, inputs.load_latest_forest(spark, data_dir))
    predictions_df = scored_df.select("msg_offset", *PREDICTION_MESSAGE.fields)
    stored_df = VersionedTable(resolve_output_folder(spark, output)).replace(
        predictions_df
    )
    log.info("Skipped %(skipped)d invalid messages of %(messages)d", observation.get)
    return stored_df


def score_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every complete historical bar with the latest model and overwrite the output table."""
    complete_df = with_indicators_and_label(inputs.load_series(spark, data_dir)).where(
        is_complete()
    )
    scored_df = scoring.score(complete_df, inputs.load_latest_forest(spark, data_dir))
    predictions_df = scored_df.select(
        *BAR_KEY, "predicted_price", "actual_price", "label", "model_version"
    )
    return VersionedTable(resolve_output_folder(spark, output)).replace(predictions_df)


def point_in_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's prediction as of its first load, and the revision caused by later loads."""
    forest = inputs.load_latest_forest(spark, data_dir)

    def with_prediction(bars_df: DataFrame, output_col: str) -> DataFrame:
        return forest.predict(bars_df, output_col).withColumn(
            output_col, when(is_complete(), col(output_col))
        )

    as_of_df = with_prediction(
        get_point_in_time_bars(read_table(spark, data_dir, "bar_history")),
        "predicted_then",
    )
    current_df = with_prediction(
        with_indicators(inputs.load_series(spark, data_dir)), "predicted_now"
    ).select(*BAR_KEY, "predicted_now")
    joined_df = as_of_df.select(
        *BAR_KEY, "known_at", "bar_id", "close", *INDICATORS, "predicted_then"
    ).join(current_df, list(BAR_KEY))
    return joined_df.withColumn(
        "revision", col("predicted_now") - col("predicted_then")
    )


def backfill_lost_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the published predictions, then score and merge in the bars that are missing one."""
    table = scoring.PredictionTable(resolve_output_folder(spark, output))
    table.load_published(inputs.load_valid_predictions(spark, data_dir))
    table.backfill(
        inputs.load_valid_bars(spark, data_dir),
        inputs.load_latest_forest(spark, data_dir),
    )
    return table.read()


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout error per model version and symbol, flagging the best version."""
    holdout_df = get_holdout_rows(inputs.load_labelled_examples(spark, data_dir))
    return scoring.compare_versions(holdout_df, inputs.forests(spark, data_dir))


def prediction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar message's prediction, with a prediction interval based on the spread across trees."""
    spread_df = inputs.load_latest_forest(spark, data_dir).predict_with_spread(
        inputs.load_valid_bars(spark, data_dir)
    )
    return spread_df.select(
        "msg_offset", SYMBOL, "predicted_price", "tree_stddev", "band_low", "band_high"
    )


def band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction interval coverage per symbol: how often the interval contains the holdout close."""
    holdout_df = get_holdout_rows(inputs.load_labelled_examples(spark, data_dir))
    return scoring.compute_interval_coverage(
        holdout_df, inputs.load_latest_forest(spark, data_dir)
    )


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions per symbol, computed from the decision paths of its bar messages."""
    return scoring.compute_feature_contributions(
        inputs.load_valid_bars(spark, data_dir),
        inputs.load_latest_forest(spark, data_dir),
    )


def multi_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast one to five bars ahead from the end of every hour."""
    return scoring.forecast_ahead(
        inputs.load_series(spark, data_dir), inputs.load_latest_forest(spark, data_dir)
    )
