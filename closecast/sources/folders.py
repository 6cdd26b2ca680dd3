"""Helpers for folders on Hadoop-compatible file systems and scratch space on shared cluster storage."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on a Hadoop-compatible file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> Folder:
        if not self.exists():
            self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """List the entries visible to Spark readers, which skip names starting with ``_`` or ``.``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, prefix: str = "", suffix: str = "") -> list[int]:
        """Return N for every entry named ``<prefix>N<suffix>``, in ascending order."""
        pattern = re.compile(rf"{re.escape(prefix)}(-?\d+){re.escape(suffix)}")
        return sorted(
            int(match[1]) for name in self.names() if (match := pattern.fullmatch(name))
        )

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a hidden staging path inside this folder. Anything left unpublished is deleted on exit."""
        staging_path = ManagedFolder(self, "_staging-")
        try:
            yield staging_path
        finally:
            staging_path.remove()

    def publish(self, source: Folder, name: str) -> None:
        """Atomically rename ``source`` to ``name`` in this folder. An existing entry is never overwritten."""
        target = self.create() / name
        if target.exists():
            raise FileExistsError(
                f"{target} already exists; is a second writer running?"
            )
        if not self._file_system.rename(source._location, target._location):
            raise OSError(f"could not rename {source} to {target}")

    def write_json(self, name: str, record: dict[str, Any]) -> ManagedPath:
        """Atomically write a small record to a new single-line JSON file, serializing dates and times as strings."""
        with self.staging() as staging_path:
            with closing(
                self._file_system.create(staging_path._location, False)
            ) as stream:
                stream.write(json.dumps(record, default=str).encode())
            self.publish(staging_path, name)
        return ManagedPath(self.spark, f"{self}/{name}")

    def read_json(self, name: str) -> dict[str, Any]:
        with closing(self._file_system.open((self / name)._location)) as stream:
            return json.loads(stream.readAllBytes())


class ManagedPath(Folder):
    """A file or folder created by the current run. These are the only paths this library deletes."""

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class ManagedFolder(ManagedPath):
    """A managed path with a unique random name."""

    def __init__(self, parent: Folder, prefix: str = ""):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent}/{self.name}")

    def remove_at_exit(self) -> None:
        self.create()._file_system.deleteOnExit(self._location)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """A new, empty folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    folder = ManagedFolder(Folder(spark, _get_scratch_root(spark)), "closecast-")
    folder.remove_at_exit()
    return folder


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark)


def require_unused_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Like :func:`resolve_output_folder`, but require an empty folder so that a full rebuild cannot double-count."""
    folder = resolve_output_folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    return folder


def materialize_to(
    scratch_folder: Folder, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to ``scratch_folder`` as Parquet and read them back."""
    path = (scratch_folder / "rows").path
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch space. Unlike a cache, the copy survives executor loss."""
    return materialize_to(create_scratch_folder(rows.sparkSession), rows)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Folder]:
    """Like :func:`create_scratch_folder`, but delete the folder on context exit. Intended for long-running jobs."""
    scratch_folder = create_scratch_folder(spark)
    try:
        yield scratch_folder
    finally:
        scratch_folder.remove()


@contextmanager
def staged(rows: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy on context exit."""
    with scratch_space(rows.sparkSession) as scratch_folder:
        yield materialize_to(scratch_folder, rows, compression)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on context exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
