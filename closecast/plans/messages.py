"""Jobs that write, read and inspect the message topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when

from closecast.operators import messages
from closecast.operators.delivery import build_daily_preview
from closecast.plans import inputs
from closecast.schemas import BAR_MESSAGE
from closecast.sources.folders import resolve_output_folder
from closecast.sources.stored import VersionedTable
from closecast.sources.tables import read_table
from closecast.sources.topics import open_topic
from closecast.streaming.system import publish_history


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every bar message, valid or not, into 14 typed columns; unparseable fields are null."""
    decoded = messages.decode(read_table(spark, data_dir, "bar_messages"), BAR_MESSAGE)
    return decoded.select("msg_offset", *BAR_MESSAGE.fields)


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid bar messages as typed rows and quarantine the rest with their raw payload and reject reason.

    A single pass writes the ``valid`` and ``rejected`` partitions of one table. Returns the rejected rows.
    """
    decoded = messages.decode(read_table(spark, data_dir, "bar_messages"), BAR_MESSAGE)
    validation_status = when(col("reject_reason").isNull(), "valid").otherwise(
        "rejected"
    )
    table = VersionedTable(resolve_output_folder(spark, output), validation_status)
    table.replace(messages.clear_accepted_payloads(decoded), compact=False)
    payload_size = octet_length("value").cast("bigint").alias("value_bytes")
    return table.read_partition("rejected").select(
        "msg_offset", "broker_time", "reject_reason", payload_size
    )


def publish_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish complete historical bars to the ``output`` topic as keyed JSON, then read them back."""
    topic = open_topic(spark, resolve_output_folder(spark, output).path)
    publish_history(read_table(spark, data_dir, "bar_history"), topic)
    published = messages.decode(topic.read(), BAR_MESSAGE)
    return published.select(
        col("key").cast("string").alias("message_key"), *BAR_MESSAGE.fields
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field names and JSON types on the bar topic to show where producers deviate from the schema."""
    return messages.profile_fields(
        read_table(spark, data_dir, "bar_messages"), BAR_MESSAGE
    )


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 predictions of each day, with prices formatted for display."""
    return build_daily_preview(inputs.load_valid_predictions(spark, data_dir))


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars in the feed, per day and overall."""
    return messages.approximate_cardinality(inputs.load_valid_bars(spark, data_dir))
