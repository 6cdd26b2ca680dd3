"""Data drift metrics that compare streamed bars with the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    get,
    inline,
    lit,
    log,
    map_from_entries,
    struct,
    to_date,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from closecast.functions.indicators import CLOSE_WINDOW, RSI_PERIOD
from closecast.functions.numbers import mean_absolute_error
from closecast.operators.dataset import feature_name, unpivot_features
from closecast.operators.joins import salted_join_by_symbol
from closecast.operators.messages import deduplicate_by_bar_time
from closecast.operators.ranks import exact_quantiles
from closecast.operators.series import ChunkedSeries
from closecast.schemas import FEATURES, SYMBOL
from closecast.sources.folders import materialize

DRIFT_BINS = 10
DRIFT_DECIMALS = 6

# Additive smoothing for bin counts, so that an empty bin has a finite logarithm.
_BIN_PRIOR = 0.5


def compare_supplied_indicators(timestamped_bars: DataFrame) -> DataFrame:
    """Compare producer-supplied indicators with values recomputed from the same closes, per symbol, after warm-up."""
    indicator_pairs = [
        struct(
            lit(name).alias("indicator"),
            col(name).alias("supplied"),
            computed.alias("computed"),
        )
        for name, computed in CLOSE_WINDOW.model_indicators().items()
    ]
    series = ChunkedSeries.on_grid(
        deduplicate_by_bar_time(timestamped_bars), "bar_time"
    ).with_neighbours()
    return (
        series.rows.where(CLOSE_WINDOW.has_rows(RSI_PERIOD))
        .select(SYMBOL, inline(array(*indicator_pairs)))
        .where(col("computed").isNotNull())
        .groupBy(SYMBOL, "indicator")
        .agg(
            F.count("*").alias("compared"),
            avg("supplied").alias("supplied_mean"),
            avg("computed").alias("computed_mean"),
            mean_absolute_error("supplied", "computed").alias("mean_abs_gap"),
        )
    )


def compute_psi(
    train_df: DataFrame, bars: DataFrame, num_bins: int = DRIFT_BINS
) -> DataFrame:
    """Compute the population stability index (``psi``) of valid bars per feature and arrival day.

    The training set is the baseline, and its exact quantiles are the bin edges. Values are rounded first, so that
    floating-point noise cannot move them across an edge.
    """
    rounded = [F.round(name, DRIFT_DECIMALS).alias(name) for name in FEATURES]
    train_values = unpivot_features(materialize(train_df.select(*rounded)))
    stream_values = unpivot_features(
        bars.select(to_date("broker_time").alias("arrival_day"), *rounded),
        "arrival_day",
    )

    # The edges and the baseline have a fixed size per feature, so they are safe to collect and broadcast.
    quantiles = exact_quantiles(
        train_values,
        "feature_index",
        "value",
        range(1, num_bins),
        num_bins,
        few_groups=True,
    )
    edges = lit([value for _, _, value in sorted(quantiles.collect())]).cast(
        "array<double>"
    )
    edge_offset = col("feature_index") * (num_bins - 1)
    bin_no = sum(
        (get(edges, edge_offset + edge) < col("value")).cast("int")
        for edge in range(num_bins - 1)
    )

    def compute_histogram(df: DataFrame, *keys: str) -> DataFrame:
        """Return the row count (``rows``) and an array of smoothed bin proportions (``shares``) per key."""
        counts = df.groupBy(*keys, bin_no.alias("bin_no")).count().groupBy(*keys)
        histogram = counts.agg(
            F.sum("count").alias("rows"),
            collect_list(struct("bin_no", "count")).alias("filled"),
        )

        def get_proportion(bin_index: Column) -> Column:
            count = zeroifnull(try_element_at(map_from_entries("filled"), bin_index))
            return (count + _BIN_PRIOR) / (col("rows") + num_bins * _BIN_PRIOR)

        return histogram.select(
            *keys,
            "rows",
            transform(lit(list(range(num_bins))), get_proportion).alias("shares")
        )

    baseline = compute_histogram(train_values, "feature_index").select(
        "feature_index", col("shares").alias("baseline")
    )
    daily_df = compute_histogram(stream_values, "feature_index", "arrival_day").join(
        broadcast(baseline), "feature_index"
    )
    terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return daily_df.select(
        feature_name(), "arrival_day", col("rows").alias("messages"), psi.alias("psi")
    )


def compute_label_range_coverage(train_df: DataFrame, bars: DataFrame) -> DataFrame:
    """Count each streamed symbol's training rows and its closes outside the per-symbol and global label ranges.

    A forest cannot extrapolate beyond the range of its training labels.
    """
    label_ranges = materialize(
        train_df.groupBy(SYMBOL).agg(
            F.count("*").alias("training_rows"),
            F.min("label").alias("label_min"),
            F.max("label").alias("label_max"),
        )
    )
    global_min, global_max = label_ranges.agg(
        F.min("label_min"), F.max("label_max")
    ).collect()[0]

    def count_out_of_range(low: Column, high: Column) -> Column:
        return F.sum((~col("close").between(low, high)).cast("int"))

    return (
        salted_join_by_symbol(bars, label_ranges, spread_by=["msg_offset"], how="left")
        .groupBy(SYMBOL)
        .agg(
            F.count("*").alias("messages"),
            zeroifnull(F.max("training_rows")).alias("training_rows"),
            F.min("label_min").alias("label_min"),
            F.max("label_max").alias("label_max"),
            count_out_of_range(col("label_min"), col("label_max")).alias(
                "outside_own_range"
            ),
            count_out_of_range(lit(global_min), lit(global_max)).alias(
                "outside_model_range"
            ),
        )
    )
