"""Replay an archived table as a stream, to rebuild a streaming job's output or simulate an incident."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from pyspark.sql.streaming import StreamingQuery

from closecast.sources.folders import create_scratch_folder

MIN_BATCHES = 3
BATCH_ROWS_PER_CORE = 4_000_000
_BATCH_COLUMN = "replay_batch"
_MIN_FILE_ROWS = 10_000


class Replay:
    """Splits an archive into batches and feeds them to a file stream one at a time, ordered by ``batch_number``.

    Each batch is a folder with enough files to use the cluster's parallelism, and is read like any other table. Use
    ``columns`` to select what to replay if ``archive_df`` has columns that are only needed for ``batch_number``.
    """

    def __init__(
        self,
        archive_df: DataFrame,
        batch_number: Column,
        columns: Sequence[str] = ("*",),
    ):
        folder = create_scratch_folder(archive_df.sparkSession)
        self._schema = archive_df.select(*columns).schema
        self._waiting = folder / "waiting"
        self._live = (folder / "live").create()
        num_files = (
            MIN_BATCHES * archive_df.sparkSession.sparkContext.defaultParallelism
        )
        writer = archive_df.select(
            *columns, batch_number.alias(_BATCH_COLUMN)
        ).write.partitionBy(_BATCH_COLUMN)
        rows_per_file = max(_MIN_FILE_ROWS, archive_df.count() // num_files + 1)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(self._waiting.path)
        self.numbers = self._waiting.numbers(f"{_BATCH_COLUMN}=")
        self._pending = list(self.numbers)

    @classmethod
    def in_order(cls, archive_df: DataFrame, order_col: str) -> Replay:
        """Create a replay ordered by ``order_col``, with roughly equal batches sized to fit the cluster."""
        rows_per_batch = (
            BATCH_ROWS_PER_CORE
            * archive_df.sparkSession.sparkContext.defaultParallelism
        )
        num_batches = max(MIN_BATCHES, archive_df.count() // rows_per_batch + 1)
        boundaries = archive_df.approxQuantile(
            order_col,
            [i / num_batches for i in range(1, num_batches)],
            0.03 / num_batches,
        )
        return cls(
            archive_df,
            size(
                F.filter(
                    lit(boundaries).cast("array<double>"),
                    lambda boundary: boundary < col(order_col),
                )
            ),
        )

    def stream(self) -> DataFrame:
        reader = self._live.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._live.path)

    def release(self, up_to: int | None = None) -> bool:
        """Publish the next batch to the stream unless its number exceeds ``up_to``. Return whether one was published."""
        if not self._pending or (up_to is not None and self._pending[0] > up_to):
            return False
        batch_name = f"{_BATCH_COLUMN}={self._pending.pop(0)}"
        self._live.publish(self._waiting / batch_name, batch_name)
        return True

    def play(self, query: StreamingQuery, up_to: int | None = None) -> None:
        """Publish batches one at a time, waiting for ``query`` to process each."""
        while self.release(up_to):
            query.processAllAvailable()
