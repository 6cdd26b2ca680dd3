"""Delivery reconciliation: check that every bar received its prediction exactly once and on time.

Offsets are not comparable across the two topics, so bars are matched on symbol, timestamp string and close. All
functions expect validated messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    max_by,
    min_by,
    to_date,
    when,
)

from closecast.functions.numbers import format_price
from closecast.functions.times import MINUTES_PER_HOUR, micros_between, period_start
from closecast.operators.ranks import exact_quantiles, top_n_per_group
from closecast.schemas import SYMBOL
from closecast.sources.folders import materialize

LATENCY_TARGET_MS = 1000
PREVIEW_ROWS = 20


def reconcile_deliveries(bars: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the ``sent`` and ``scored`` counts and earliest broker times for each bar seen on either topic.

    Uses a union and one aggregation instead of a join, so duplicates are combined map-side before the only shuffle.
    """
    key_cols = [SYMBOL, "timestamp", "close"]
    sent = bars.select(*key_cols, col("broker_time").alias("sent_at"))
    scored = predictions.withColumnsRenamed(
        {"actual_price": "close", "broker_time": "scored_at"}
    )
    return (
        sent.unionByName(
            scored.select(*key_cols, "scored_at"), allowMissingColumns=True
        )
        .groupBy(*key_cols)
        .agg(
            count("sent_at").alias("sent"),
            count("scored_at").alias("scored"),
            F.min("sent_at").alias("sent_at"),
            F.min("scored_at").alias("scored_at"),
        )
    )


def find_discrepancies(bars: DataFrame, predictions: DataFrame) -> DataFrame:
    """Find bars with ``lost`` or ``repeated`` predictions, and ``orphan`` predictions with no matching bar."""
    sent, scored = col("sent"), col("scored")
    finding = (
        when(sent == 0, "orphan").when(scored < sent, "lost").otherwise("repeated")
    )
    mismatches = reconcile_deliveries(bars, predictions).where(sent != scored)
    return mismatches.select(
        SYMBOL, "timestamp", "close", sent, scored, finding.alias("finding")
    )


def compute_hourly_latency(
    bars: DataFrame, predictions: DataFrame, target_ms: float = LATENCY_TARGET_MS
) -> DataFrame:
    """Compute exact latency quantiles per arrival hour, with counts of bars scored overall and within the target."""
    latencies = materialize(
        reconcile_deliveries(bars, predictions)
        .where(col("sent_at").isNotNull())
        .select(
            period_start("sent_at", MINUTES_PER_HOUR).alias("arrival_hour"),
            (micros_between(col("sent_at"), col("scored_at")) / 1000).alias("latency"),
        )
    )
    counts = latencies.groupBy("arrival_hour").agg(
        count("*").alias("bars"),
        count("latency").alias("answered"),
        count_if(col("latency") < target_ms).alias("within_target"),
        F.max("latency").alias("max_ms"),
    )
    quantiles = (
        exact_quantiles(latencies, "arrival_hour", "latency", parts=[50, 99], whole=100)
        .groupBy("arrival_hour")
        .agg(
            min_by("latency", "part").alias("median_ms"),
            max_by("latency", "part").alias("p99_ms"),
        )
    )
    report = counts.join(quantiles, "arrival_hour", "left")
    return report.select(
        "arrival_hour",
        "bars",
        "answered",
        "within_target",
        "median_ms",
        "p99_ms",
        "max_ms",
    )


def build_daily_preview(predictions: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` predictions per arrival day, with prices formatted for display."""
    with_batch_day = predictions.withColumn("batch_day", to_date("broker_time"))
    return top_n_per_group(
        with_batch_day, "batch_day", [asc("msg_offset")], n, "row_no"
    ).select(
        "batch_day",
        "row_no",
        "msg_offset",
        "timestamp",
        SYMBOL,
        format_price("predicted_price").alias("predicted_text"),
        format_price("actual_price").alias("actual_text"),
    )
