"""Readers that load the input tables with explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closecast.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of the input table ``table_name``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<table_name>.parquet``."""
    return read_input(spark, f"{data_dir}/{table_name}.parquet", table_name)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small report DataFrame from one or more rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], schema.names), schema
    )


def stream_files(spark: SparkSession, path: str, ddl: str, **options: str) -> DataFrame:
    """Stream the Parquet file at ``path``, or the files that arrive anywhere under it."""
    # The file stream source accepts a single file only when the path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(ddl).options(recursiveFileLookup="true", **options)
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table's files in no guaranteed order, at about 256 MB per core per micro-batch."""
    max_bytes = str(2**28 * spark.sparkContext.defaultParallelism)
    return stream_files(
        spark,
        f"{data_dir}/{table_name}.parquet",
        INPUT_SCHEMAS[table_name],
        maxBytesPerTrigger=max_bytes,
    )
