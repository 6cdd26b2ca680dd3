"""Data mixing with a time-varying curriculum, implemented using only built-in DataFrame functions.

Training time runs from 0 to 1. Each source has a piecewise-linear schedule, defined by weights at evenly spaced times.
The schedule's total integral determines the source's target word count, and its integral up to a given time determines
how much of that target is consumed by then. Each source's documents are read in a seeded random order, once per epoch,
and each is positioned at the time when the cumulative word count reaches its offset.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from closecast.llm.columns import (
    evaluate_once,
    temp_column_names,
    array_sum,
    split_words,
)
from closecast.sources.folders import materialize

_PRECEDING_ROWS = Window.unboundedPreceding, -1


@dataclass(frozen=True)
class MixSettings:
    """``budget`` is the mix size as a multiple of the corpus word count; ``max_epochs`` caps samples per document."""

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget must not be negative, and max_epochs must be 1 or more"
            )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return ``source, schedule``, assigning ``schedules`` round-robin to sources in code point order, nulls last."""
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("schedule", get(schedule_array, rank % len(schedules)))
    )


def build_curriculum(
    docs: DataFrame, schedules: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row per sampled document and epoch, range-partitioned and sorted by training ``position``.

    Adds ``size`` (word count), ``source_size``, ``target`` (the source's target word count), ``slot`` (an input row id,
    unique within a source), ``epoch``, ``take`` and ``position``. ``take`` equals ``size``, except in a source's final
    sample, which is truncated at the target rounded to a whole word. Each unused document gets one row, sorted last,
    with ``take`` 0 and null ``epoch`` and ``position``.

    Null is treated as a regular source, duplicate rows count as separate documents, and documents with no words are
    never sampled. A source without a schedule has target 0. The result does not depend on partitioning.
    """
    key, sort_hash, bucket, size, plan, offset, slot, sample = temp_column_names(
        docs, "key", "draw", "bucket", "size", "plan", "offset", "slot", "use"
    )
    # Buckets are ranges of the sort hash. Using about sqrt(rows) buckets keeps both the rows per bucket and the
    # buckets per source small, even if the corpus is heavily skewed towards one source.
    bucket_bits = math.isqrt(docs.count()).bit_length() + 2
    doc_hash = xxhash64(lit(settings.seed), "doc_id", "text")
    bucketed_docs = docs.withColumns(
        {
            key: _source_key(),
            sort_hash: doc_hash,
            bucket: shiftright(doc_hash, 64 - bucket_bits),
            size: F.size(split_words("text")).cast("long"),
        }
    )
    buckets = materialize(
        bucketed_docs.groupBy(key, bucket)
        .agg(F.sum(size))
        .toDF("key", "bucket", "size")
    )
    plans = _build_bucket_plans(buckets, schedules, settings).toDF(key, bucket, plan)

    window = Window.partitionBy(key, bucket).orderBy(sort_hash, "doc_id", size)
    offset_in_bucket = coalesce(
        F.sum(size).over(window.rowsBetween(*_PRECEDING_ROWS)), lit(0)
    )
    indexed_docs = bucketed_docs.join(plans, [key, bucket]).withColumns(
        {
            offset: col(plan)["ahead"] + offset_in_bucket,
            slot: shiftleft(bucket, 32) + row_number().over(window),
        }
    )
    samples = indexed_docs.withColumn(
        sample,
        explode_outer(
            _document_epochs(col(plan), col(offset), col(size), settings.max_epochs)
        ),
    )
    output_columns = {
        "size": col(size),
        "source_size": col(plan)["source_size"],
        "target": col(plan)["target"],
        "slot": col(slot),
        "epoch": col(sample)["epoch"],
        "take": coalesce(col(sample)["take"], lit(0)),
        "position": col(sample)["position"],
    }
    sort_keys = asc_nulls_last("position"), "slot", "source"
    curriculum = samples.withColumns(output_columns).drop(
        key, sort_hash, bucket, size, plan, offset, slot, sample
    )
    return curriculum.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def round_to_whole_documents(curriculum: DataFrame) -> DataFrame:
    """Keep the samples that cover at least half of their document, for readers that cannot truncate documents."""
    return curriculum.where("take > 0 AND 2 * take >= size")


def _source_key() -> Column:
    """Return a null-safe join key by wrapping ``source`` in a struct."""
    return struct(col("source").cast("string").alias("source"))


def _build_bucket_plans(
    buckets: DataFrame, schedules: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each bucket's word offset within its source, along with the source's target and schedule."""
    source_sizes = buckets.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        source_sizes.join(_integrate_schedules(schedules), "key", "left"), settings
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy("key").orderBy("bucket").rowsBetween(*_PRECEDING_ROWS)
    )
    plans = buckets.withColumn("ahead", coalesce(bucket_offset, lit(0))).join(
        targets, "key"
    )
    return materialize(
        plans.select(
            "key", "bucket", struct("ahead", *targets.columns[1:]).alias("plan")
        )
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``knots``, the cumulative ``areas`` under its schedule, and its mean ``weight``.

    A single knot defines a constant weight, and null or negative knots are treated as 0. If a source has multiple
    schedules, the lexicographically largest is used.
    """
    by_source = schedules.where(F.size("schedule") > 0).groupBy(
        _source_key().alias("key")
    )
    by_source = by_source.agg(
        F.max(col("schedule").cast("array<double>")).alias("schedule")
    )
    knots = when(F.size("schedule") == 1, concat("schedule", "schedule")).otherwise(
        col("schedule")
    )
    by_source = by_source.select(
        "key", transform(knots, lambda knot: greatest(knot, lit(0.0))).alias("knots")
    )

    def integrate_to_knot(knot: Column, index: Column) -> Column:
        return (
            array_sum(F.slice("knots", 1, index + 1), "double")
            - (get("knots", 0) + knot) / 2
        )

    by_source = by_source.withColumn("areas", transform("knots", integrate_to_knot))
    return by_source.withColumn(
        "weight", element_at("areas", -1) / (F.size("areas") - 1)
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget by weight using water-filling, redistributing any excess over a source's epoch limit.

    Sources saturate in order of capacity per unit weight. For each source, assuming all preceding sources are
    saturated gives a candidate level (words per unit weight) for the rest; the true level is the maximum candidate.
    The unpartitioned windows process only one row per source.
    """
    capacity = settings.max_epochs * col("source_size")
    weight = coalesce("weight", lit(0.0))
    saturation_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "key"
    )
    all_rows = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(
            F.sum(value).over(saturation_window.rowsBetween(*_PRECEDING_ROWS)), lit(0)
        )

    remaining = float(settings.budget) * F.sum("source_size").over(
        all_rows
    ) - sum_preceding(capacity)
    levels = sources.withColumn(
        "level",
        try_divide(remaining, F.sum(weight).over(all_rows) - sum_preceding(weight)),
    )
    target = least(
        capacity.cast("double"),
        weight * coalesce(F.max("level").over(all_rows), lit(0.0)),
    )
    return levels.select("key", "source_size", target.alias("target"), "knots", "areas")


def _document_epochs(
    plan: Column, offset: Column, size: Column, max_epochs: int
) -> Column:
    """Return an array of ``epoch, take, position`` structs, one for each epoch in which the document is sampled."""
    quota = F.round(plan["target"]).cast("long")

    def build_sample(epoch: Column) -> Column:
        start = epoch * plan["source_size"] + offset
        take = least(size, quota - start)
        position = _inverse_schedule_cdf(
            try_divide(start + take / 2, quota), plan["knots"], plan["areas"]
        )
        return when(
            take > 0,
            struct(
                epoch.alias("epoch"), take.alias("take"), position.alias("position")
            ),
        )

    return array_compact(transform(sequence(lit(0), lit(max_epochs - 1)), build_sample))


def _inverse_schedule_cdf(fraction: Column, knots: Column, areas: Column) -> Column:
    """Return the time at which a schedule reaches ``fraction`` of its integral, by solving a quadratic between knots."""
    target_area = fraction * element_at(areas, -1)
    num_segments = F.size(areas) - 1

    def solve_segment(segment: Column) -> Column:
        residual = target_area - get(areas, segment)
        left = get(knots, segment)
        right = get(knots, segment + 1)
        weight_at_root = sqrt(
            greatest(left * left + 2 * (right - left) * residual, lit(0.0))
        )
        return (
            segment
            + coalesce(try_divide(2 * residual, left + weight_at_root), lit(0.0))
        ) / num_segments

    return evaluate_once(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_segment
    )
