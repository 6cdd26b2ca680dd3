"""Exact order statistics and top-N queries that avoid sorting an entire group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    log1p,
    row_number,
    shiftright,
    signum,
    zeroifnull,
)

from closecast.functions.numbers import ceil_fraction

_BUCKETS_PER_PASS = 4096
_BUCKETS_PER_LOG_UNIT = 1000


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered in ``rank_col``. Spark limits each group before the shuffle."""
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= n)


def nth_smallest(
    df: DataFrame,
    value_col: Column,
    rank_fn: Callable[[int], int],
    weight_col: Column | None = None,
) -> int | None:
    """Return the value at 1-based rank ``rank_fn(n)`` among n integers in ascending order, or None if n is 0.

    Each row counts as ``weight_col`` occurrences of its value, one by default. Each pass builds a histogram of a few
    thousand equal-width buckets and narrows to the one containing the target rank, so any 64-bit range takes at most
    six passes and the data is never sorted.
    """
    weight = lit(1) if weight_col is None else weight_col
    values_df = df.select(value_col.alias("value"), weight.alias("repeats")).dropna()
    agg_exprs = zeroifnull(F.sum("repeats")), F.min("value"), F.max("value")
    count, low, high = values_df.agg(*agg_exprs).collect()[0]
    target_rank = rank_fn(count)
    while low != high:
        shift = ((high - low) // _BUCKETS_PER_PASS).bit_length()
        buckets = (
            values_df.where(col("value").between(low, high))
            .groupBy(shiftright("value", shift))
            .agg(*agg_exprs)
        )
        for _, count, low, high in sorted(buckets.collect()):
            if target_rank <= count:
                break
            target_rank -= count
    return low


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    parts: Sequence[int],
    whole: int,
    few_groups: bool = False,
) -> DataFrame:
    """Return the value at ascending rank ``ceil(n * part / whole)`` for each ``part`` and each group of n values.

    Values are counted in log-scale buckets about 0.1 percent wide. Only the distinct values in buckets containing a
    target rank are then sorted. ``df`` is scanned twice. Set ``few_groups`` only if the number of groups is bounded,
    because it broadcasts the target buckets.
    """

    def with_count_below(
        counts: DataFrame, keys: Sequence[str], order_by: str
    ) -> DataFrame:
        cumulative_count = F.sum("count").over(
            Window.partitionBy(*keys).orderBy(order_by)
        )
        return counts.withColumn("below", cumulative_count - col("count"))

    contains_rank = (col("position") - col("below")).between(1, col("count"))
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    bucketed_df = df.where(col(value_col).isNotNull()).select(
        group_col, value_col, bucket.alias("band")
    )

    target_buckets = (
        with_count_below(
            bucketed_df.groupBy(group_col, "band").count(), [group_col], "band"
        )
        .withColumn("size", F.sum("count").over(Window.partitionBy(group_col)))
        .withColumn("part", explode(lit(list(parts))))
        .withColumn("position", ceil_fraction(col("size"), col("part"), whole))
        .where(contains_rank)
        .select(
            group_col,
            "band",
            "part",
            (col("position") - col("below")).alias("position"),
        )
    )
    if few_groups:
        candidates = (
            bucketed_df.join(broadcast(target_buckets), [group_col, "band"])
            .groupBy(group_col, "part", "position", value_col)
            .count()
        )
    else:
        candidates = (
            bucketed_df.groupBy(group_col, "band", value_col)
            .count()
            .join(target_buckets, [group_col, "band"])
        )
    return (
        with_count_below(candidates, [group_col, "part"], value_col)
        .where(contains_rank)
        .select(group_col, "part", value_col)
    )
