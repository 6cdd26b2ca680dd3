"""Streaming jobs that incrementally maintain a summary table.

Each job maps every row to a partial aggregate, then merges the partial aggregates with an associative and commutative
aggregation. The result is therefore independent of batch boundaries and arrival order.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from closecast.functions.times import minute_interval
from closecast.operators.feeds import (
    combine_bars,
    finish_bars,
    trades_as_bars,
    usable_events,
)
from closecast.operators.messages import decode, get_timestamped_messages
from closecast.operators.series import ChunkedSeries
from closecast.schemas import BAR_MESSAGE, INPUT_SCHEMAS, PREDICTION_MESSAGE, SYMBOL
from closecast.sources.folders import Folder
from closecast.sources.stored import Partitions, VersionedTable, by_day, by_hour
from closecast.streaming.job import DeduplicatedTable, StreamJob

SESSION_GAP_MINUTES = 5


class SummaryJob(StreamJob):
    """Upserts each batch's partial aggregates into a table with schema ``ddl``. Replaying a batch is a no-op."""

    def __init__(self, folder: Folder, ddl: str, partition: Column | None = None):
        super().__init__(folder)
        self.table = VersionedTable(folder / "table", partition, ddl)
        self._state = [self.table]

    @abstractmethod
    def fold(self, summaries: DataFrame) -> DataFrame:
        """Merge the partial aggregates of each group."""

    def process(
        self, batch_df: DataFrame, batch_id: int, beside: Partitions | None = None
    ) -> None:
        self.table.merge(batch_df, self.fold, batch_id, beside=beside)

    def read(self) -> DataFrame:
        return self.table.read()


class LatestPredictions(SummaryJob):
    """Maintains a serving table of each symbol's latest prediction by ``bar_time``, breaking ties by highest offset."""

    _LATEST = ("bar_time", "msg_offset", "predicted_price", "actual_price")

    def __init__(self, folder: Folder):
        super().__init__(
            folder,
            "stock_symbol string, bar_time timestamp_ntz, msg_offset bigint, predicted_price double, "
            "actual_price double, messages bigint",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return get_timestamped_messages(messages, PREDICTION_MESSAGE).selectExpr(
            SYMBOL, *self._LATEST, "1L AS messages"
        )

    def fold(self, summaries: DataFrame) -> DataFrame:
        latest = F.max(struct(*self._LATEST))
        fields = [latest[name].alias(name) for name in self._LATEST]
        return summaries.groupBy(SYMBOL).agg(
            *fields, F.sum("messages").alias("messages")
        )


class RejectRates(SummaryJob):
    """Tracks the bar message count and reject rate over sliding windows of arrival time."""

    def __init__(
        self,
        folder: Folder,
        window_duration: str = "60 minutes",
        slide_duration: str = "15 minutes",
    ):
        schema = "period_start timestamp_ntz, period_end timestamp_ntz, messages bigint, rejected bigint"
        super().__init__(folder, schema, by_day("period_start"))
        self._period = F.window("broker_time", window_duration, slide_duration)

    def prepare(self, messages: DataFrame) -> DataFrame:
        windowed_df = decode(messages, BAR_MESSAGE).select(
            self._period.alias("period"), "reject_reason"
        )
        return windowed_df.selectExpr(
            "period.start AS period_start",
            "period.end AS period_end",
            "1L AS messages",
            "bigint(reject_reason IS NOT NULL) AS rejected",
        )

    def fold(self, summaries: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("messages", "rejected")]
        return summaries.groupBy("period_start", "period_end").agg(*totals)

    def read(self) -> DataFrame:
        return (
            super().read().withColumn("reject_rate", col("rejected") / col("messages"))
        )


class FeedSessions(SummaryJob):
    """Sessionizes each symbol's bar messages, starting a new session after a gap longer than ``gap_minutes``.

    Stored sessions are split at midnight, so a late message rewrites only its own day's partition. :meth:`read` merges them.
    """

    def __init__(self, folder: Folder, gap_minutes: int = SESSION_GAP_MINUTES):
        schema = "stock_symbol string, session_start timestamp_ntz, session_end timestamp_ntz, messages bigint"
        super().__init__(folder, schema, by_day("session_start"))
        self._gap = minute_interval(gap_minutes)
        self._totals = [
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
        ]

    def prepare(self, messages: DataFrame) -> DataFrame:
        timestamped_df = get_timestamped_messages(messages, BAR_MESSAGE)
        return timestamped_df.selectExpr(
            SYMBOL,
            "bar_time AS session_start",
            "bar_time AS session_end",
            "1L AS messages",
        )

    def fold(self, summaries: DataFrame) -> DataFrame:
        per_second_df = summaries.groupBy(SYMBOL, "session_start").agg(
            *self._totals[1:]
        )
        return (
            self._days(per_second_df)
            .runs_within_chunks(self._starts_session, self._totals)
            .rows
        )

    def read(self) -> DataFrame:
        return self._days(super().read()).join_cut_runs(
            self._starts_session, self._totals
        )

    @staticmethod
    def _days(sessions: DataFrame) -> ChunkedSeries:
        return ChunkedSeries.on_grid(sessions, "session_start", chunk_days=1)

    def _starts_session(self, window: WindowSpec) -> Column:
        latest_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return col("session_start") > latest_end + self._gap


class LiveBars(SummaryJob):
    """Aggregates trades into one-minute bars, deduplicating across batches. A late trade updates its bar.

    A batch rewrites only the hourly partitions that it touches, each holding at most 60 bars per symbol.
    """

    def __init__(self, folder: Folder):
        trade_type = "struct<ts: timestamp_ntz, tick_id: bigint, price: double>"
        schema = (
            f"timestamp timestamp_ntz, stock_symbol string, first_trade {trade_type}, last_trade {trade_type}, high double, "
            "low double, volume bigint, trades bigint"
        )
        super().__init__(folder, schema, by_hour("timestamp"))
        dedup_keys = ["tick_id", "ts", SYMBOL]
        self._trades = DeduplicatedTable(
            folder / "trades",
            INPUT_SCHEMAS["trade_ticks"],
            dedup_keys,
            "tick_id",
            by_hour("ts"),
        )
        self._state.append(self._trades.table)

    def prepare(self, trades: DataFrame) -> DataFrame:
        return usable_events(trades)

    def fold(self, summaries: DataFrame) -> DataFrame:
        return combine_bars(summaries)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert bars for new trades. A bar is in the same hour as its trades, so the same partitions need updating."""
        bars = trades_as_bars(self._trades.add(batch_df, batch_id))
        super().process(bars, batch_id, beside=self._trades.table.latest_partitions())

    def read(self) -> DataFrame:
        return finish_bars(super().read())
