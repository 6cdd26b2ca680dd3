"""Reconstruct each bar as of its first load, before later loads corrected it or backfilled earlier bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    get,
    lag,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from closecast.functions.indicators import LOOKBACK
from closecast.functions.times import micros_since_origin
from closecast.operators.history import is_usable_bar
from closecast.operators.indicators import with_indicators
from closecast.operators.rows import max_row_per_key
from closecast.operators.series import CHUNK, ChunkedSeries
from closecast.schemas import BAR_KEY, SOURCE_FEATURES, SYMBOL
from closecast.sources.folders import materialize


def get_point_in_time_bars(history: DataFrame) -> DataFrame:
    """Return each bar's version and indicators as of ``known_at``, its earliest load time.

    A *view* is a snapshot of one symbol and day as of a load that added new bars to it. It contains those bars and any
    that may fall in their indicator lookback windows. Only views with new bars near the start of the day read from
    earlier days.
    """
    usable_bars = history.where(is_usable_bar() & col("loaded_at").isNotNull())
    versions = materialize(
        _with_version_validity(
            max_row_per_key(usable_bars, [*BAR_KEY, "loaded_at"], "bar_id")
        )
    )
    boundary_bars = materialize(
        versions.where("opens_day OR closes_day").drop("needed_at")
    )

    same_day_bars = versions.select(
        "*", col("day").alias("view_day"), explode("needed_at").alias("as_of")
    )
    lookback_bars = boundary_bars.where("closes_day").join(
        _get_lookback_days(boundary_bars.where("loaded_at = known_at")), [SYMBOL, "day"]
    )
    candidates = same_day_bars.drop("needed_at").unionByName(lookback_bars)
    active_versions = candidates.where(
        "loaded_at <= as_of AND (replaced_at IS NULL OR as_of < replaced_at)"
    )
    is_new = (col("day") == col("view_day")) & (col("known_at") == col("as_of"))
    view_key = struct("view_day", "as_of").alias(CHUNK)
    views = active_versions.select(
        *BAR_KEY,
        "known_at",
        "bar_id",
        "close",
        *SOURCE_FEATURES,
        is_new.alias("is_new"),
        view_key,
    )
    return (
        with_indicators(ChunkedSeries(views, ("timestamp",), is_cut=False))
        .where("is_new")
        .drop("is_new")
    )


def _with_version_validity(versions: DataFrame) -> DataFrame:
    """Annotate each bar version with ``day``, ``known_at``, ``replaced_at`` and the views that may depend on it.

    ``needed_at`` lists the load times whose same-day views may need the version. ``closes_day`` flags versions that
    views of later days may also need, and ``opens_day`` flags bars whose own lookback may extend into earlier days.

    A bar arrived *in order* (counted in the ``punctual_*`` columns) if no later bar of the same day was loaded before
    it, so it is visible to every later bar. A lookback window therefore spans at most ``LOOKBACK`` in-order bars,
    regardless of any late-arriving bars between them.
    """
    day_window = Window.partitionBy(SYMBOL, "day")
    # Both windows use ``age`` in place of the timestamp so that they share a single sort.
    version_window = Window.partitionBy(SYMBOL, "day", "age").orderBy(
        desc("bar_id"), desc("loaded_at")
    )
    reverse_window = day_window.orderBy("age")
    dependents_window = day_window.orderBy("punctual_left").rangeBetween(-LOOKBACK, 0)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    partitioned_df = versions.withColumn("day", to_date("timestamp")).repartition(
        SYMBOL, "day"
    )
    validity_df = partitioned_df.withColumn(
        "age", -micros_since_origin("timestamp")
    ).withColumns(
        {
            "known_at": F.min("loaded_at").over(version_window.rowsBetween(start, end)),
            "replaced_at": F.min("loaded_at").over(
                version_window.rowsBetween(start, -1)
            ),
        }
    )
    in_order_count = count_if(col("loaded_at") == col("due_at"))
    counts_df = validity_df.withColumn(
        "due_at", F.min("known_at").over(reverse_window)
    ).withColumns(
        {
            "punctual_left": in_order_count.over(reverse_window),
            "punctual_all": in_order_count.over(reverse_window.rowsBetween(start, end)),
        }
    )
    has_pending_successors = col("known_at") < F.max("due_at").over(dependents_window)
    return counts_df.select(
        *partitioned_df.columns,
        "known_at",
        "replaced_at",
        collect_set("known_at").over(dependents_window).alias("needed_at"),
        (col("punctual_all") - col("punctual_left") < LOOKBACK).alias("opens_day"),
        ((col("punctual_left") <= LOOKBACK) | has_pending_successors).alias(
            "closes_day"
        ),
    )


def _get_lookback_days(boundary_bars: DataFrame) -> DataFrame:
    """Return the earlier days that each view must read, given one row per ``opens_day`` or ``closes_day`` bar.

    The previous day usually covers the lookback. Otherwise, fall back to searching all of the symbol's earlier days.
    """
    earliest_loads = F.slice(sort_array(collect_list("known_at")), 1, LOOKBACK).alias(
        "earliest"
    )
    opening_loads = collect_set(when(col("opens_day"), col("known_at"))).alias("loads")
    daily_loads = materialize(
        boundary_bars.groupBy(SYMBOL, "day").agg(earliest_loads, opening_loads)
    )
    previous_day = lag(struct("day", "earliest")).over(
        Window.partitionBy(SYMBOL).orderBy("day")
    )
    views = daily_loads.withColumn("before", previous_day).selectExpr(
        SYMBOL, "day AS view_day", "before", "explode(loads) AS as_of"
    )
    is_covered = coalesce(
        get("before.earliest", LOOKBACK - 1) <= col("as_of"), lit(False)
    )
    previous_day_df = views.where(is_covered).withColumn("day", col("before.day"))

    known_count = size(F.filter("earliest", lambda known_at: known_at <= col("as_of")))
    candidate_days = (
        views.where(~is_covered)
        .join(daily_loads, SYMBOL)
        .where((col("day") < col("view_day")) & (known_count > 0))
    )
    reverse_window = Window.partitionBy(SYMBOL, "view_day", "as_of").orderBy(
        desc("day")
    )
    fallback_df = candidate_days.withColumn(
        "found", F.sum(known_count).over(reverse_window) - known_count
    ).where(col("found") < LOOKBACK)
    output_cols = SYMBOL, "day", "view_day", "as_of"
    return previous_day_df.select(*output_cols).union(fallback_df.select(*output_cols))
