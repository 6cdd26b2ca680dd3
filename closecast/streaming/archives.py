"""Streaming jobs that ingest a topic into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, lit, pmod

from closecast.functions.times import from_wire_time
from closecast.operators.messages import (
    filter_accepted,
    decode,
    filter_rejected,
    decode_valid_messages,
    with_bar_time,
    clear_accepted_payloads,
)
from closecast.schemas import (
    BAR_MESSAGE,
    PREDICTION_MESSAGE,
    REJECTED_MESSAGE_SCHEMA,
    SYMBOL,
)
from closecast.sources.folders import Folder
from closecast.sources.stored import AppendTable, by_hour
from closecast.streaming.job import DeduplicatedTable, StreamJob

CONSUMED_PREDICTION_SCHEMA = f"msg_offset bigint, broker_time timestamp_ntz, {PREDICTION_MESSAGE.ddl}, bar_time timestamp_ntz"

# Rows with unparseable timestamps are hashed into this many partitions.
_UNDATED_PARTITIONS = 16


class PredictionConsumer(StreamJob):
    """Stores each valid prediction message exactly once, in ``table`` if given, and quarantines invalid messages."""

    def __init__(self, folder: Folder, table: Folder | None = None):
        self.predictions = AppendTable(
            table or folder / "predictions", CONSUMED_PREDICTION_SCHEMA
        )
        self.rejects = AppendTable(folder / "rejects", REJECTED_MESSAGE_SCHEMA)
        super().__init__(folder, [self.predictions])

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return clear_accepted_payloads(
            with_bar_time(decode(messages_df, PREDICTION_MESSAGE))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.append(filter_accepted(batch_df), batch_id)
        self.rejects.append(filter_rejected(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.predictions.read().drop("batch_id")


class BarArchiver(StreamJob):
    """Archives valid bar messages for training, deduplicating by symbol and timestamp string and keeping the first."""

    needs_bar_order = True

    def __init__(self, folder: Folder):
        super().__init__(folder)
        ddl = f"msg_offset bigint, {BAR_MESSAGE.ddl}"
        undated_partition = format_string(
            "undated-%d", pmod(F.hash("timestamp"), lit(_UNDATED_PARTITIONS))
        )
        partition_expr = coalesce(
            by_hour(from_wire_time("timestamp")), undated_partition
        )
        self._bars = DeduplicatedTable(
            folder / "bars", ddl, ["timestamp", SYMBOL], "msg_offset", partition_expr
        )
        self._state = [self._bars.table]

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return decode_valid_messages(messages_df, BAR_MESSAGE).drop("broker_time")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._bars.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._bars.table.read().drop("batch_id")
