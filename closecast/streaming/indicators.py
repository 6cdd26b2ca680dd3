"""Streaming indicator computation on the bar stream, using the same expressions as training."""

from abc import abstractmethod

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from closecast.functions.indicators import LOOKBACK
from closecast.functions.times import to_wire_time
from closecast.models.registry import ModelRegistry
from closecast.models.scoring import score
from closecast.operators.dataset import is_complete
from closecast.operators.indicators import with_indicators
from closecast.operators.messages import (
    filter_accepted,
    decode_with_bar_time,
    encode,
    filter_rejected,
    clear_accepted_payloads,
)
from closecast.operators.ranks import top_n_per_group
from closecast.operators.series import ChunkedSeries
from closecast.schemas import (
    BAR_MESSAGE,
    INDICATORS,
    PREDICTION_MESSAGE,
    REJECTED_MESSAGE_SCHEMA,
    SYMBOL,
)
from closecast.session import run_concurrently
from closecast.sources.folders import Folder, cached, staged
from closecast.sources.stored import AppendTable, VersionedTable
from closecast.sources.topics import Topic
from closecast.streaming.job import StreamJob

_CLOSE_SCHEMA = (
    "msg_offset bigint, stock_symbol string, bar_time timestamp_ntz, close double"
)


class LiveSeriesJob(StreamJob):
    """Appends timestamped bar messages to each symbol's series, keeping only its last ``LOOKBACK`` closes as state.

    A message is *late*, and excluded from the series, if an earlier message for its symbol had the same or a later
    ``bar_time``. The stored closes are prepended to each batch, which is then processed as a regular chunked series. A
    grouped stateful function would instead cause skew by sending all of a hot symbol's messages to one task.
    """

    needs_bar_order = True

    def __init__(self, folder: Folder, topic: Topic | None = None):
        super().__init__(folder, [topic])
        self.recent_closes = VersionedTable(folder / "recent_closes", ddl=_CLOSE_SCHEMA)
        self._state = [self.recent_closes]

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Decode bar messages. ``timestamp`` is dropped because it is just ``bar_time`` in wire format, when that is set."""
        return clear_accepted_payloads(
            decode_with_bar_time(messages, BAR_MESSAGE)
        ).drop("timestamp", *INDICATORS)

    @abstractmethod
    def emit(self, messages: DataFrame, batch_id: int) -> None:
        """Write a batch that has been enriched with the computed indicators and ``is_late``."""

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a new batch. It is staged rather than cached, since Spark does not reuse shuffles that read from a cache."""
        if not self.recent_closes.has_batch(batch_id):
            observation = Observation()
            with staged(
                batch_df.observe(observation, count("*").alias("messages"))
            ) as messages:
                self.process(messages, batch_id, observation.get["messages"])

    def process(
        self, batch_df: DataFrame, batch_id: int, row_count: int | None = None
    ) -> None:
        """Compute indicators, emit the batch and update the state. Passing ``row_count`` avoids a second scan."""
        state_df = self.recent_closes.read()
        flagged = _flag_late_messages(
            state_df, batch_df, batch_df.count() if row_count is None else row_count
        )
        indicators_df = with_indicators(flagged.where(~col("is_late")))
        excluded_df = flagged.rows.where("is_late IS NOT FALSE")
        with cached(
            indicators_df.unionByName(excluded_df, allowMissingColumns=True).drop(
                "_record"
            )
        ) as series_df:
            self.emit(series_df.where("is_new"), batch_id)
            latest_df = top_n_per_group(
                series_df.where("NOT is_late"),
                SYMBOL,
                [desc("bar_time")],
                LOOKBACK,
                "age",
            )
            self.recent_closes.replace(
                latest_df.select(state_df.columns), {"batch_id": batch_id}
            )


def _flag_late_messages(
    state_df: DataFrame, batch_df: DataFrame, row_count: int
) -> ChunkedSeries:
    """Union the stored closes with the batch, flagging messages that do not advance their symbol's ``bar_time`` as late.

    Rejected messages are retained with a null ``is_late``. Their ``bar_time`` is set to null so that they cannot make
    other messages late, and null symbols are replaced with a hash of the offset to spread those rows across tasks.
    """
    old_df, new_df = (
        df.withColumn("is_new", lit(df is batch_df)) for df in (state_df, batch_df)
    )
    bar_time = when(isnull("reject_reason"), col("bar_time"))
    symbol = coalesce(SYMBOL, F.hash("msg_offset").cast("string"))
    closes = new_df.withColumns({"bar_time": bar_time, SYMBOL: symbol}).unionByName(
        old_df, allowMissingColumns=True
    )
    sort_key = expr("struct(bar_time, NOT is_new, ~msg_offset)")
    series = ChunkedSeries.of_offsets(
        closes, "is_new", "msg_offset", row_count
    ).running_max("_record", sort_key)
    return series.with_columns(
        {"is_late": when(isnotnull("bar_time"), sort_key != col("_record"))}
    )


class LiveIndicators(LiveSeriesJob):
    """Stores every timestamped bar message with its four indicators, which are null for late messages."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = ", ".join(
            [
                _CLOSE_SCHEMA,
                "is_late boolean",
                *(f"{name} double" for name in INDICATORS),
            ]
        )
        self.table = AppendTable(folder / "indicators", schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            super()
            .prepare(messages)
            .select("msg_offset", SYMBOL, "bar_time", "close", "reject_reason")
        )

    def emit(self, messages: DataFrame, batch_id: int) -> None:
        self.table.append(filter_accepted(messages), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class IndicatorScorer(LiveSeriesJob):
    """Publishes predictions based on recomputed indicators instead of those supplied by the producer.

    ``rejects`` receives invalid, ``untimed`` and ``late`` messages, as well as ``incomplete`` ones, whose return is
    undefined because their close is zero. Incomplete messages are still included in their series.
    """

    def __init__(self, folder: Folder, registry: ModelRegistry, topic: Topic):
        super().__init__(folder, topic)
        self.rejects = AppendTable(folder / "rejects", REJECTED_MESSAGE_SCHEMA)
        self._registry = registry
        self._topic = topic

    def emit(self, messages: DataFrame, batch_id: int) -> None:
        model = self._registry.current()
        reason = coalesce(
            "reject_reason",
            when(col("is_late"), "late").when(~is_complete(), "incomplete"),
        )
        validated_df = messages.withColumn("reject_reason", reason)
        scored_df = score(filter_accepted(validated_df), model).withColumn(
            "timestamp", to_wire_time("bar_time")
        )
        predictions = encode(scored_df, PREDICTION_MESSAGE)
        writes = [
            lambda: self._topic.send(predictions, batch_id),
            lambda: self.rejects.append(filter_rejected(validated_df), batch_id),
        ]
        run_concurrently(messages.sparkSession, writes)
