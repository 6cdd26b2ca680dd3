"""DataFrame helpers for computed columns and deduplication.

Deduplication uses aggregation rather than a window filter, so partial aggregation reduces duplicates before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, max_by, min_by, struct


def with_columns_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace expensive columns via a single-row generator, so the optimizer cannot inline them into filters."""
    passthrough_cols = [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in map(str.lower, columns)
    ]
    return df.select(
        *passthrough_cols,
        inline(array(struct(*(column.alias(name) for name, column in columns.items()))))
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, lambda name: max_by(name, order_by))


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, lambda name: min_by(name, order_by))


def first_row_per_new_key(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key not in ``existing_df``, whose keys must be unique."""
    # Avoid an anti join: the optimizer may push it below the aggregation, where rows are not yet deduplicated.
    existing_keys = existing_df.select(*keys, lit(True).alias("_known"))
    return (
        min_row_per_key(df, keys, order_by)
        .join(existing_keys, list(keys), "left")
        .where("_known IS NULL")
        .drop("_known")
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[str], Column]
) -> DataFrame:
    agg_exprs = [agg_fn(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)
