"""Tables that support repeated and incremental writes.

Every table stages new files and commits them with an atomic rename, so a job can be killed at any point and safely
rerun. Existing files are never overwritten. Each table supports one writer at a time.
"""

import math
from collections.abc import Callable, Collection, Iterable
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    substring,
    to_date,
    translate,
)
from pyspark.sql.types import StructType

from closecast.sources.folders import Folder, ManagedPath, ManagedFolder

# Number of recent versions that a running stream retains for readers.
KEPT_STREAM_VERSIONS = 100

# A partition's runs are compacted whenever this many are in the same size tier.
RUNS_PER_MERGE = 4

# Partitions, specified by a DataFrame of rows in them or, to avoid scanning it, by their partition values.
Partitions = DataFrame | Collection[str]

# The (min, max) of one column, keyed by partition value.
Ranges = dict[str, tuple[Any, Any]]

_PARTITION_COLUMN = "part"
_MAX_RANGES = 8


def by_day(timestamp_col: Column | str) -> Column:
    """Return a daily partition expression. Rows with a null timestamp share one partition."""
    return coalesce(to_date(timestamp_col).cast("string"), lit("undated"))


def by_hour(timestamp_col: Column | str) -> Column:
    """Return an hourly partition expression over a ``timestamp_ntz``, for tables updated in many micro-batches."""
    return translate(
        substring(concat(timestamp_col), 1, len("yyyy-MM-dd HH")), " ", "T"
    )


def _resolve_partition_names(
    partitions: Partitions, partition_expr: Column
) -> list[str]:
    """Return the folder names of ``partitions``."""
    if isinstance(partitions, DataFrame):
        partitions = [
            value for (value,) in partitions.select(partition_expr).distinct().collect()
        ]
    return [f"{_PARTITION_COLUMN}={value}" for value in partitions]


def _write(
    df: DataFrame,
    target: Folder,
    partition_expr: Column | None,
    compact: bool = True,
    file_rows: int | None = None,
) -> None:
    """Write ``df`` as Parquet. With ``compact``, rebalance first to minimize the number of files per partition."""
    writer = df.write
    if partition_expr is not None:
        df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        writer = (
            df.hint("rebalance", _PARTITION_COLUMN) if compact else df
        ).write.partitionBy(_PARTITION_COLUMN)
    (writer.option("maxRecordsPerFile", file_rows) if file_rows else writer).parquet(
        target.path
    )


def _data_folders(manifest: dict[str, Any]) -> set[str]:
    return {path.partition("/")[0] for path in manifest["parts"].values()}


def _run_boundaries(num_batches: int) -> list[int]:
    """Return the batch count at which each of a partition's runs ends.

    Each digit of ``num_batches`` in base ``RUNS_PER_MERGE`` is the number of runs in that size tier.
    """
    boundaries, run_size = [], 1
    while num_batches:
        if num_batches % (run_size * RUNS_PER_MERGE):
            boundaries.append(num_batches)
            num_batches -= run_size
        else:
            run_size *= RUNS_PER_MERGE
    return boundaries


class AppendTable:
    """An append-only table whose writes are idempotent per batch ID.

    It is stored as standard partitioned Parquet, ``[part=P/]batch_id=N``, so any reader can open it. ``file_rows``
    limits the number of rows per file.
    """

    def __init__(
        self,
        folder: Folder,
        ddl: str,
        partition_expr: Column | None = None,
        file_rows: int | None = None,
    ):
        self.folder = folder.create()
        self._file_rows = file_rows
        self._ddl = ddl
        self._columns = StructType.fromDDL(ddl).fieldNames()
        self._partition = partition_expr

    def holds_batches(self) -> bool:
        return bool(self.folder.names())

    def next_batch_id(self) -> int:
        """Return the next batch ID of an unpartitioned table, for non-streaming writers."""
        return max(self.folder.numbers("batch_id="), default=-1) + 1

    def append(self, df: DataFrame, batch_id: int) -> list[Folder]:
        """Append the table's columns from ``df`` and return the batch's folders (none for an empty batch).

        Retrying an interrupted write adds only the missing partitions.
        """
        batch_name = f"batch_id={batch_id}"
        if (self.folder / batch_name).exists():
            return [self.folder / batch_name]
        with self.folder.staging() as staging_path:
            # Partition by a constant so that an empty batch creates no file; an unpartitioned write would create one.
            is_unpartitioned = self._partition is None
            partition_expr = lit(0) if is_unpartitioned else self._partition
            _write(
                df.select(self._columns),
                staging_path,
                partition_expr,
                compact=not is_unpartitioned,
                file_rows=self._file_rows,
            )
            targets = {
                part: self.folder if is_unpartitioned else self.folder / part
                for part in staging_path.names()
            }
            for part, target in targets.items():
                if not (target / batch_name).exists():
                    target.publish(staging_path / part, batch_name)
        return [target / batch_name for target in targets.values()]

    def read(self, folders: Iterable[Folder] | None = None) -> DataFrame:
        """Read the whole table or only ``folders``, including each row's ``batch_id``."""
        paths = [
            folder.path for folder in ([self.folder] if folders is None else folders)
        ]
        reader = self.folder.spark.read.schema(f"{self._ddl}, batch_id bigint").option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).drop(_PARTITION_COLUMN)


class VersionedTable:
    """A table that supports overwrites and upserts, with snapshot isolation for readers.

    The manifest ``versions/N.json`` lists the folders under ``data/`` that make up version N. A merge rewrites the
    affected partitions to new folders and reuses the rest. With ``ddl``, the table reads as empty until the first write.

    A stream commits one version per batch, so it deletes its own superseded files once they fall out of retention, and
    when it stops. Files from earlier job runs are never deleted; :meth:`superseded_folders` lists the unused folders.
    """

    def __init__(
        self,
        folder: Folder,
        partition_expr: Column | None = None,
        ddl: str | None = None,
    ):
        self.folder = folder
        self._ddl = ddl
        self._versions = folder / "versions"
        self._data = folder / "data"
        self._partition = partition_expr
        self._last_written = 0
        self._last_used: dict[ManagedFolder, int] = {}
        self._own_manifests: dict[int, ManagedPath] = {}

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        if (
            self._last_written
            and not (self._versions / f"{self._last_written + 1}.json").exists()
        ):
            return self._last_written
        return max(self._versions.numbers(suffix=".json"), default=0)

    def is_empty(self) -> bool:
        return self.version() == 0

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the commit metadata of a version, defaulting to the latest."""
        return self._manifest(version)["notes"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the stream writing to this table has already committed ``batch_id``."""
        return not self.is_empty() and self.notes().get("batch_id", -1) >= batch_id

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the latest."""
        manifest = self._manifest(version)
        return self._read(manifest, manifest["parts"])

    def read_partition(self, value: str) -> DataFrame:
        """Read one partition from the latest version."""
        return self._read(self._manifest(), [f"{_PARTITION_COLUMN}={value}"])

    def read_beside(self, partitions: Partitions) -> DataFrame:
        """Read the latest version of ``partitions``, given as partition values or as a DataFrame of rows in them."""
        return self._read(
            self._manifest(), _resolve_partition_names(partitions, self._partition)
        )

    def replace(
        self, df: DataFrame, notes: dict[str, Any] | None = None, compact: bool = True
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        self._commit(df, {}, notes or {}, compact)
        return self.read()

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        notes: dict[str, Any] | None = None,
        beside: Partitions | None = None,
    ) -> None:
        """Upsert ``updates_df`` into the table.

        ``merge_fn`` receives the union of the updates and the existing rows of their partitions, and returns the rows
        to keep. It must not move rows between partitions or leave a partition empty. Streams pass ``batch_id`` so that
        a replayed batch is a no-op even if ``merge_fn`` is not idempotent. ``beside`` avoids a second scan of the
        updates to find the affected partitions, and must include all of them.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return
        notes = (notes or {}) | ({} if batch_id is None else {"batch_id": batch_id})
        if self.is_empty():
            self._commit(merge_fn(updates_df), {}, notes)
        else:
            affected_partitions = updates_df if beside is None else beside
            existing_df = (
                self.read()
                if self._partition is None
                else self.read_beside(affected_partitions)
            )
            self._commit(
                merge_fn(existing_df.unionByName(updates_df)),
                self._manifest()["parts"],
                notes,
            )

    def clear_superseded(self, retained_versions: int = 1) -> None:
        """Delete files from this instance's streaming writes that the latest ``retained_versions`` do not need."""
        max_expired_version = self._last_written - retained_versions
        for version in [
            version for version in self._own_manifests if version <= max_expired_version
        ]:
            self._own_manifests.pop(version).remove()
        for data_folder in [
            data_folder
            for data_folder, last_used in self._last_used.items()
            if last_used <= max_expired_version
        ]:
            data_folder.remove()
            del self._last_used[data_folder]

    def close(self) -> None:
        """Finish a streaming write, retaining only its latest version. Another writer may then take over."""
        self.clear_superseded()
        self._last_written, self._last_used, self._own_manifests = 0, {}, {}

    def superseded_folders(self) -> list[str]:
        """List the data folders not referenced by the latest version, for a retention job to delete."""
        referenced_folders = _data_folders(self._manifest())
        return [
            (self._data / name).path
            for name in self._data.names()
            if name not in referenced_folders
        ]

    def _manifest(self, version: int | None = None) -> dict[str, Any]:
        version = version or self.version()
        if version:
            return self._versions.read_json(f"{version}.json")
        if self._ddl is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return {
            "schema": StructType.fromDDL(self._ddl).jsonValue(),
            "parts": {},
            "notes": {},
        }

    def _read(self, manifest: dict[str, Any], parts: Iterable[str]) -> DataFrame:
        paths = [
            (self._data / manifest["parts"][part]).path
            for part in parts
            if part in manifest["parts"]
        ]
        return self.folder.spark.read.schema(
            StructType.fromJson(manifest["schema"])
        ).parquet(*paths)

    def _commit(
        self,
        df: DataFrame,
        existing_parts: dict[str, str],
        notes: dict[str, Any],
        compact: bool = True,
    ) -> None:
        data_folder, new_parts = self._store(df, compact)
        self._show(
            data_folder,
            {
                "schema": df.schema.jsonValue(),
                "parts": existing_parts | new_parts,
                "notes": notes,
            },
        )

    def _store(
        self, df: DataFrame, compact: bool = True
    ) -> tuple[ManagedFolder, dict[str, str]]:
        """Write ``df`` to a new data folder, and return the folder and each partition's relative path."""
        data_folder = ManagedFolder(self._data)
        _write(df, data_folder, self._partition, compact)
        if self._partition is None:
            return data_folder, {"all": data_folder.name}
        return data_folder, {
            part: f"{data_folder.name}/{part}" for part in data_folder.names()
        }

    def _show(self, data_folder: ManagedFolder, manifest: dict[str, Any]) -> None:
        version = self.version() + 1
        manifest_file = self._versions.write_json(f"{version}.json", manifest)
        if "batch_id" in manifest["notes"]:
            self._own_manifests[version], self._last_used[data_folder] = (
                manifest_file,
                version - 1,
            )
        referenced_folders = _data_folders(manifest)
        self._last_used |= {
            folder: version
            for folder in self._last_used
            if folder.name in referenced_folders
        }
        self._last_written = version
        self.clear_superseded(KEPT_STREAM_VERSIONS)


class LookupTable(VersionedTable):
    """A table for streaming appends and lookups whose cost scales with the batch size.

    Each batch adds one *run* (a folder) to every partition it writes to. Size-tiered compaction merges runs of equal
    size, so after n batches a partition has O(log n) runs and each row has been rewritten O(log n) times.
    """

    def __init__(self, folder: Folder, ddl: str, partition_expr: Column):
        super().__init__(folder, partition_expr, f"{ddl}, batch_id bigint")
        self._columns = StructType.fromDDL(ddl).fieldNames()

    def add(self, df: DataFrame, batch_id: int, beside: Partitions) -> DataFrame:
        """Append ``df`` and return the stored rows. ``beside`` specifies its partitions. A replayed batch adds nothing."""
        if not self.has_batch(batch_id):
            manifest = self._manifest()
            batch_counts = manifest.get("batches", {})
            updated_counts = {
                part: batch_counts.get(part, 0) + 1
                for part in _resolve_partition_names(beside, self._partition)
            }
            runs_to_compact = set(self._runs(batch_counts, updated_counts)) - set(
                self._runs(updated_counts, updated_counts)
            )
            batch_df = df.select(
                *self._columns, lit(batch_id).cast("long").alias("batch_id")
            )
            data_folder, new_parts = self._store(
                batch_df.union(self._read(manifest, runs_to_compact))
                if runs_to_compact
                else batch_df
            )
            new_runs = {
                f"{part}#{updated_counts[part]}": path
                for part, path in new_parts.items()
            }
            parts = {
                run: path
                for run, path in manifest["parts"].items()
                if run not in runs_to_compact
            } | new_runs
            notes = {"batch_id": batch_id, "runs": list(new_runs)}
            self._show(
                data_folder,
                manifest
                | {
                    "parts": parts,
                    "batches": batch_counts | updated_counts,
                    "notes": notes,
                },
            )
        manifest = self._manifest()
        return (
            self._read(manifest, manifest["notes"]["runs"])
            .where(col("batch_id") == batch_id)
            .drop("batch_id")
        )

    def latest_partitions(self) -> list[str]:
        """Return the partition values written by the latest batch, reading only metadata."""
        return [
            run.removeprefix(f"{_PARTITION_COLUMN}=").rpartition("#")[0]
            for run in self.notes().get("runs", [])
        ]

    def ranges_of(self, df: DataFrame, column: str) -> Ranges:
        """Return the min and max of ``column`` in ``df``, keyed by partition value."""
        stats = df.groupBy(self._partition).agg(F.min(column), F.max(column)).toArrow()
        partition_values, min_values, max_values = (
            values.to_pylist() for values in stats.columns
        )
        return dict(zip(partition_values, zip(min_values, max_values)))

    def read_near(
        self,
        df: DataFrame,
        before_batch: int,
        within_range_of: str,
        ranges: Ranges | None = None,
    ) -> DataFrame:
        """Read rows from earlier batches, pruned to the partitions and ``within_range_of`` column ranges of ``df``.

        Other folders are not listed. Each partition has its own range, so a late row does not defeat Parquet data
        skipping; adjacent ranges are merged only when there are more than ``_MAX_RANGES``. Pass ``ranges`` to reuse
        an existing :meth:`ranges_of` result for ``df``.
        """
        column = col(within_range_of)
        data_type = df.schema[within_range_of].dataType
        if ranges is None:
            ranges = self.ranges_of(df, within_range_of)
        sorted_ranges = sorted(ranges.values())
        group_size = max(1, math.ceil(len(ranges) / _MAX_RANGES))
        range_groups = [
            sorted_ranges[start : start + group_size]
            for start in range(0, len(sorted_ranges), group_size)
        ]
        bounds = [
            (group[0][0], max(high for _, high in group)) for group in range_groups
        ]
        predicates = (
            column.between(*(lit(str(bound)).cast(data_type) for bound in pair))
            for pair in bounds
        )
        manifest = self._manifest()
        stored_df = self._read(
            manifest,
            self._runs(
                manifest.get("batches", {}),
                _resolve_partition_names(ranges, self._partition),
            ),
        )
        return stored_df.where(
            (col("batch_id") < before_batch) & reduce(or_, predicates, lit(False))
        ).drop("batch_id")

    @staticmethod
    def _runs(batch_counts: dict[str, int], parts: Iterable[str]) -> list[str]:
        return [
            f"{part}#{boundary}"
            for part in parts
            for boundary in _run_boundaries(batch_counts.get(part, 0))
        ]


class RecordLog:
    """A log of small numbered JSON records, such as one per batch. Adding a record does not trigger a Spark job."""

    def __init__(self, folder: Folder, ddl: str):
        self.folder = folder.create()
        self._ddl = ddl

    def __contains__(self, number: int) -> bool:
        return (self.folder / f"{number}.json").exists()

    def __len__(self) -> int:
        return len(self.folder.names())

    def add(self, number: int, record: dict[str, Any]) -> None:
        self.folder.write_json(f"{number}.json", record)

    def get(self, number: int) -> dict[str, Any]:
        """Return the record with the given number, or an empty dict if it does not exist."""
        return self.folder.read_json(f"{number}.json") if number in self else {}

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self._ddl).json(self.folder.path)
