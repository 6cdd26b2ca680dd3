"""Base class and shared utilities for streaming jobs.

No job sets a watermark, so messages are processed however late they arrive. Without one, Spark's state store could never
evict anything, so job state is persisted in tables instead, and each batch reads only the partitions that it touches.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Event, Lock
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from closecast.operators.rows import first_row_per_new_key
from closecast.sources.folders import Folder, cached
from closecast.sources.replay import Replay
from closecast.sources.stored import AppendTable, LookupTable, VersionedTable
from closecast.sources.topics import Topic

log = logging.getLogger(__name__)

_STOP_CHECK_SECONDS = 1


class StreamJob(ABC):
    """Base class for micro-batch streaming jobs. The checkpoint and the job's own tables are stored in ``folder``.

    ``needs_bar_order`` marks a job whose result depends on the arrival order of each symbol's bars.
    """

    needs_bar_order = False

    def __init__(
        self, folder: Folder, outputs: Sequence[Topic | AppendTable | None] = ()
    ):
        self.folder = folder
        self._outputs = [output for output in outputs if output is not None]
        self._state: list[VersionedTable] = []
        self._busy = Lock()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's row-level transformations, which are planned once on the input streams."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch of prepared rows. Must be idempotent, because the batch is replayed after a failure."""

    def start(self, *streams: DataFrame, drain: bool = False) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one. With ``drain``, stop once it has caught up."""
        checkpoint = self.folder / "progress"
        if checkpoint.exists():
            log.info("Continuing from %s", checkpoint)
        elif any(output.holds_batches() for output in self._outputs):
            raise FileExistsError(
                f"{checkpoint} is new, but an output already holds another stream's batches"
            )
        prepared_df = self.prepare(*streams)
        writer = prepared_df.writeStream.option(
            "checkpointLocation", checkpoint.path
        ).foreachBatch(self._handle_alone)
        return (writer.trigger(availableNow=True) if drain else writer).start()

    def _handle_alone(self, batch_df: DataFrame, batch_id: int) -> None:
        """Handle a batch under the lock. A stopped query does not wait for its callback, so cleanup could race with it."""
        with self._busy:
            self.handle(batch_df, batch_id)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Call :meth:`process` on a cached batch, so that its messages are fetched and decoded once."""
        with cached(batch_df):
            self.process(batch_df, batch_id)

    @contextmanager
    def running(
        self, *streams: DataFrame, drain: bool = False
    ) -> Iterator[StreamingQuery]:
        """Start and yield the query. On exit, stop it and clean up superseded state."""
        query = self.start(*streams, drain=drain)
        try:
            yield query
        finally:
            query.stop()
            with self._busy:
                for table in self._state:
                    table.close()

    def run(
        self, *streams: DataFrame, drain: bool = False, stop: Event | None = None
    ) -> None:
        """Run until drained or until ``stop`` is set. A failed batch raises, and the next run replays it."""
        with self.running(*streams, drain=drain) as query:
            await_any_termination([query], stop)

    def replay(self, *archives: Replay) -> Self:
        """Run on archives instead of live streams, reading one batch from each at a time until all are exhausted."""
        with self.running(*(archive.stream() for archive in archives)) as query:
            query.processAllAvailable()
            while sum(archive.release() for archive in archives):
                query.processAllAvailable()
        return self


def await_any_termination(
    queries: Sequence[StreamingQuery], stop: Event | None = None
) -> None:
    """Block until any query terminates or ``stop`` is set. Raise the query's exception if it failed."""
    while not any(query.awaitTermination(_STOP_CHECK_SECONDS) for query in queries):
        if stop is not None and stop.is_set():
            log.info("Stopping; the next run continues after the last finished batch")
            return


class DeduplicatedTable:
    """A table that keeps the first row for each key, however late a duplicate arrives.

    ``partition`` must be derived from the keys, so that a duplicate lookup reads only one partition. Within it,
    Parquet skips files outside the batch's range of the first key, so that key should increase with arrival order.
    """

    def __init__(
        self,
        folder: Folder,
        ddl: str,
        keys: Sequence[str],
        arrival_col: str,
        partition: Column,
    ):
        self.table = LookupTable(folder, ddl, partition)
        self._keys = list(keys)
        self._arrival = arrival_col

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the first row for each new key. A replayed batch returns the same rows."""
        ranges = self.table.ranges_of(df, self._keys[0])
        existing_df = self.table.read_near(
            df, before_batch=batch_id, within_range_of=self._keys[0], ranges=ranges
        )
        return self.table.add(
            first_row_per_new_key(df, existing_df, self._keys, self._arrival),
            batch_id,
            beside=ranges.keys(),
        )
