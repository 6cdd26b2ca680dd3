"""Message topics backed by Kafka or a folder. Both return rows matching ``schemas.ENVELOPE_SCHEMA``."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    when,
    zeroifnull,
)

from closecast.functions.times import to_utc_ntz
from closecast.schemas import ENVELOPE_SCHEMA
from closecast.sources.folders import Folder
from closecast.sources.stored import AppendTable
from closecast.sources.tables import stream_files

_KAFKA_SCHEME = "kafka://"
_KAFKA_OFFSET_BITS = 47


class Topic(Protocol):
    def stream(self, ordered: bool = False, **options: str) -> DataFrame:
        """Stream messages from the earliest offset. ``options``, such as a rate limit, are passed to the Spark source.

        With ``ordered``, the stream fails if offsets cannot be guaranteed to follow each symbol's arrival order.
        """

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def send(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows with ``key`` and ``value`` columns. Streaming writers pass their ``batch_id``."""

    def holds_batches(self) -> bool:
        """Return whether the topic has recorded batch IDs, and so would treat a new stream's batches as duplicates."""


class FolderTopic:
    """A topic backed by Parquet files. Writes are atomic and idempotent per batch ID.

    ``max_messages_per_file`` caps file size, so a reader can limit messages per batch with ``maxFilesPerTrigger``.
    """

    def __init__(self, folder: Folder, max_messages_per_file: int | None = None):
        self._folder = folder
        self._batches = AppendTable(
            folder, ENVELOPE_SCHEMA, file_rows=max_messages_per_file
        )

    def stream(self, ordered: bool = False, **options: str) -> DataFrame:
        return stream_files(
            self._folder.spark, self._folder.path, ENVELOPE_SCHEMA, **options
        )

    def read(self) -> DataFrame:
        return (
            self._folder.spark.read.schema(ENVELOPE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self._folder.path)
        )

    def send(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Append messages, keeping an upstream ``msg_offset`` if present or assigning offsets after the topic's latest."""
        if "msg_offset" not in messages_df.columns:
            next_offset = (
                self.read().agg(zeroifnull(F.max("msg_offset") + 1)).collect()[0][0]
            )
            messages_df = messages_df.withColumn(
                "msg_offset", monotonically_increasing_id() + next_offset
            )
        if batch_id is None:
            batch_id = self._batches.next_batch_id()
        self._batches.append(
            messages_df.withColumn("broker_time", to_utc_ntz(current_timestamp())),
            batch_id,
        )

    def holds_batches(self) -> bool:
        return self._batches.holds_batches()


class KafkaTopic:
    """A Kafka topic with at-least-once writes: a replayed batch is sent again.

    Requires Spark's Kafka connector on the classpath. ``client_config`` holds Kafka client settings, such as
    ``security.protocol``, for every reader and writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        client_config: dict[str, str] | None = None,
    ):
        self._spark = spark
        self.servers = servers
        self.name = name
        settings = (client_config or {}) | {"bootstrap.servers": servers}
        self._connection = {
            f"kafka.{key.removeprefix('kafka.')}": value
            for key, value in settings.items()
        }
        self._reading = self._connection | {
            "subscribe": name,
            "startingOffsets": "earliest",
        }

    def stream(self, ordered: bool = False, **options: str) -> DataFrame:
        records_df = (
            self._spark.readStream.format("kafka")
            .options(**self._reading | options)
            .load()
        )
        return from_kafka_records(records_df, ordered)

    def read(self) -> DataFrame:
        return from_kafka_records(
            self._spark.read.format("kafka").options(**self._reading).load()
        )

    def send(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        writer = messages_df.select("key", "value").write.format("kafka").mode("append")
        writer.options(**self._connection, topic=self.name).save()

    def holds_batches(self) -> bool:
        return False


def from_kafka_records(records_df: DataFrame, ordered: bool = False) -> DataFrame:
    """Convert Kafka records to ``ENVELOPE_SCHEMA``.

    Kafka offsets are per partition, so the partition is packed into the high bits to make ``msg_offset`` unique and
    increasing within each key. There is no ordering across partitions, and a symbol's unkeyed messages may land in any
    of them. With ``ordered``, an unkeyed message outside partition 0 therefore raises an error.
    """
    offset = shiftleft(col("partition").cast("long"), _KAFKA_OFFSET_BITS) + col(
        "offset"
    )
    if ordered:
        error_message = "this job needs each symbol's bars in order: key them by symbol, or use a topic with one partition"
        offset = when(
            isnull("key") & (col("partition") > 0), raise_error(error_message)
        ).otherwise(offset)
    return records_df.select(
        offset.alias("msg_offset"),
        to_utc_ntz(col("timestamp")).alias("broker_time"),
        "key",
        "value",
    )


def open_topic(
    spark: SparkSession, location: str, kafka_config: dict[str, str] | None = None
) -> Topic:
    """Open a Kafka topic if ``location`` is ``kafka://host:port[,host:port]/name``, otherwise a folder-backed topic."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(Folder(spark, location))
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return KafkaTopic(spark, servers, name, kafka_config)
