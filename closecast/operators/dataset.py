"""Dataset preparation: labels, train/test splits and training examples."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    percentile_approx,
    posexplode,
    to_date,
    when,
)

from closecast.functions.indicators import CLOSE_WINDOW, PriceWindow
from closecast.functions.numbers import all_finite, floor_fraction, mean_absolute_error
from closecast.functions.times import (
    seconds_since_origin,
    timestamp_from_origin_seconds,
)
from closecast.operators.indicators import with_price_columns
from closecast.operators.ranks import nth_smallest
from closecast.operators.series import ChunkedSeries
from closecast.schemas import BAR_KEY, SOURCE_FEATURES, FEATURES, SYMBOL
from closecast.sources.folders import staged

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = Fraction(4, 5)


def is_complete() -> Column:
    """Check that all of a bar's features are finite, as required for scoring and training."""
    return all_finite(FEATURES)


def get_complete_bars(bars: DataFrame) -> DataFrame:
    """Filter current bars to complete ones without computing indicators, which are only undefined for a zero close."""
    return bars.where(all_finite(SOURCE_FEATURES) & (col("close") != 0))


def with_label(bars: ChunkedSeries) -> DataFrame:
    """Add the next close as ``label``. A series' last bar uses its own close; a single-bar series has no label."""
    price_window = PriceWindow(lookback=1)
    return with_price_columns(bars, {"label": price_window.label()}, price_window)


def with_indicators_and_label(bars: ChunkedSeries) -> DataFrame:
    """Add the four indicators and the label in one pass."""
    return with_price_columns(
        bars, CLOSE_WINDOW.model_indicators() | {"label": CLOSE_WINDOW.label()}
    )


def summarize_label_horizons(bars: ChunkedSeries) -> DataFrame:
    """Summarize labels per symbol and horizon (``next_minute``, ``same_day`` or ``later_day``).

    The features do not encode time gaps, so ``naive_mae`` shows how much error longer-horizon labels introduce.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "label": lead("close").over(window),
            "label_time": lead("timestamp").over(window),
        }

    minutes_ahead = (
        seconds_since_origin("label_time") - seconds_since_origin("timestamp")
    ) / 60
    is_same_day = to_date("label_time") == to_date("timestamp")
    horizon = (
        when(minutes_ahead == 1, "next_minute")
        .when(is_same_day, "same_day")
        .otherwise("later_day")
    )
    labelled = bars.windowed(build_lead_columns, before=0, after=1).rows.where(
        col("label").isNotNull()
    )
    return labelled.groupBy(SYMBOL, horizon.alias("horizon")).agg(
        count("*").alias("bars"),
        avg(minutes_ahead).alias("mean_minutes_ahead"),
        mean_absolute_error("close", "label").alias("naive_mae"),
    )


def split_each_series(
    bars: ChunkedSeries, train_fraction: Fraction = TRAIN_FRACTION
) -> ChunkedSeries:
    """Split each symbol chronologically into train and test, adding ``split``, ``row_no`` and ``series_rows``."""
    is_train = col("row_no") <= floor_fraction(
        col("series_rows"), *train_fraction.as_integer_ratio()
    )
    return bars.numbered().with_columns(
        {"split": when(is_train, TRAIN).otherwise(TEST)}
    )


def split_at_global_cutoff(
    bars: ChunkedSeries, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Split all symbols at a single ``cutoff`` time with ``train_fraction`` of the bars before it, ignoring ties.

    ``label_crosses`` flags label leakage: training bars whose label comes from a test bar.
    """
    with staged(
        bars.rows.groupBy(seconds_since_origin("timestamp").alias("second")).count()
    ) as counts:
        cutoff_second = nth_smallest(
            counts, col("second"), lambda n: int(n * train_fraction) + 1, col("count")
        )
    cutoff = timestamp_from_origin_seconds(lit(cutoff_second).cast("bigint"))
    with_next_time = bars.windowed(
        lambda window: {"_next": lead("timestamp").over(window)}, before=0, after=1
    ).rows
    is_train = col("timestamp") < cutoff
    return with_next_time.withColumns(
        {
            "cutoff": cutoff,
            "split": when(is_train, TRAIN).otherwise(TEST),
            "label_crosses": is_train & coalesce(col("_next") >= cutoff, lit(False)),
        }
    ).drop("_next")


def build_examples(bars: ChunkedSeries) -> DataFrame:
    """Return complete, labelled bars with their features, split and row number.

    Indicators, labels and the split are computed on the full series before incomplete or unlabelled bars are dropped.
    """
    split_series = split_each_series(bars.only(*SOURCE_FEATURES, "close"))
    labelled = with_indicators_and_label(split_series).where(
        is_complete() & col("label").isNotNull()
    )
    features = [col(name).cast("double") for name in FEATURES]
    return labelled.select(
        *BAR_KEY, *features, "label", "split", "close", "row_no", "series_rows"
    )


def get_training_rows(df: DataFrame) -> DataFrame:
    return df.where(col("split") == TRAIN)


def get_holdout_rows(df: DataFrame) -> DataFrame:
    return df.where(col("split") == TEST)


def split_for_validation(df: DataFrame) -> DataFrame:
    """Split the training set again chronologically, so hyperparameters can be tuned without using the test set."""
    train_df = get_training_rows(df).drop("split", "row_no", "series_rows")
    return split_each_series(ChunkedSeries.on_grid(train_df)).rows


def unpivot_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the feature columns into ``feature_index`` and ``value`` rows, keeping ``id_cols``."""
    return df.select(
        *id_cols, posexplode(array(*FEATURES)).alias("feature_index", "value")
    )


def feature_name() -> Column:
    """Look up the feature name for ``feature_index``, aliased as ``feature``."""
    return lit(list(FEATURES))[col("feature_index")].alias("feature")


def approximate_bin_edges(
    train_df: DataFrame, num_bins: int = 256, accuracy: int = 10_000
) -> DataFrame:
    """Approximate equal-frequency bin edges for each feature, with a rank error of ``1 / accuracy``."""
    percentiles = expr(
        f"array({', '.join(f'{edge / num_bins}D' for edge in range(1, num_bins))})"
    )
    bin_edges = (
        unpivot_features(train_df)
        .groupBy("feature_index")
        .agg(
            count("*").alias("training_rows"),
            percentile_approx("value", percentiles, accuracy).alias("edges"),
        )
        .select(
            "feature_index",
            "training_rows",
            posexplode("edges").alias("edge_index", "edge"),
        )
    )
    return bin_edges.select(
        feature_name(),
        (col("edge_index") + 1).alias("edge_no"),
        "training_rows",
        "edge",
    )
