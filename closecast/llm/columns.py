"""Column expressions and DataFrame helpers shared by several operators. None of them runs Python on executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def content_hash(*values: Column | str) -> Column:
    """Return a non-null 96-bit hash to use as a join or grouping key, so the values need not be shuffled."""
    hash_inputs = [expr for value in values for expr in (isnull(value), value)]
    return struct(
        xxhash64(*hash_inputs).alias("high"), F.hash(*hash_inputs).alias("low")
    )


def temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column in ``df``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` for a join back to data with potentially skewed keys.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle. Grouping
    by a struct hides the aggregate's output partitioning, which forces such a shuffle of its one row per key.
    """
    (key_struct_col,) = temp_column_names(df, "keys")
    return (
        df.groupBy(struct(*keys).alias(key_struct_col))
        .agg(*aggregates)
        .select(f"{key_struct_col}.*", "*")
        .drop(key_struct_col)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
