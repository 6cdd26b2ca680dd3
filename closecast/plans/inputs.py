"""Shared helpers that load and prepare the input tables for jobs."""

from pyspark.sql import DataFrame, SparkSession

from closecast.models.forest import Forest, load_forests
from closecast.models.registry import ModelRegistry
from closecast.operators.dataset import build_examples
from closecast.operators.history import build_bar_series, get_current_bars
from closecast.operators.messages import get_timestamped_messages, decode_valid_messages
from closecast.operators.series import ChunkedSeries
from closecast.schemas import BAR_MESSAGE, PREDICTION_MESSAGE
from closecast.sources.folders import Folder
from closecast.sources.replay import Replay
from closecast.sources.tables import read_table


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_bars(read_table(spark, data_dir, "bar_history"))


def load_series(spark: SparkSession, data_dir: str) -> ChunkedSeries:
    return build_bar_series(read_table(spark, data_dir, "bar_history"))


def load_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_examples(load_series(spark, data_dir))


def load_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_valid_messages(
        read_table(spark, data_dir, "bar_messages"), BAR_MESSAGE
    )


def load_timestamped_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_timestamped_messages(
        read_table(spark, data_dir, "bar_messages"), BAR_MESSAGE
    )


def load_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_valid_messages(
        read_table(spark, data_dir, "prediction_messages"), PREDICTION_MESSAGE
    )


def load_timestamped_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_timestamped_messages(
        read_table(spark, data_dir, "prediction_messages"), PREDICTION_MESSAGE
    )


def create_bar_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_order(read_table(spark, data_dir, "bar_messages"), "msg_offset")


def create_prediction_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_order(
        read_table(spark, data_dir, "prediction_messages"), "msg_offset"
    )


def forests(spark: SparkSession, data_dir: str) -> list[Forest]:
    return load_forests(read_table(spark, data_dir, "forest_nodes"))


def load_latest_forest(spark: SparkSession, data_dir: str) -> Forest:
    return forests(spark, data_dir)[-1]


def create_registry_with_latest_forest(data_dir: str, folder: Folder) -> ModelRegistry:
    """Create a model registry under ``folder`` and publish the latest stored forest to it."""
    registry = ModelRegistry(folder / "models")
    registry.publish(load_latest_forest(folder.spark, data_dir))
    return registry
