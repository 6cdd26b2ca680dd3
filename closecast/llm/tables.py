"""Schemas and readers for the corpus tables, and tokenizer path resolution."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "toxic": "int"},
    "conversations": {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    },
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to match the schema of ``table``."""
    return df.select(
        *(
            col(name).cast(dtype).alias(name)
            for name, dtype in TABLE_SCHEMAS[table].items()
        )
    )


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` and conform it to the table's schema."""
    return conform_to_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``).

    The file is read only on the machine that submits the job.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
