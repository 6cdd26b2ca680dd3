"""Jobs that build labels, train/test splits and the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closecast.models.evaluation import no_change_error
from closecast.operators import dataset
from closecast.plans import inputs
from closecast.schemas import BAR_KEY, FEATURES
from closecast.sources.folders import resolve_output_folder
from closecast.sources.stored import VersionedTable


def next_close_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with its symbol's next close, the model's prediction target."""
    return dataset.with_label(inputs.load_series(spark, data_dir)).select(
        *BAR_KEY, "close", "label"
    )


def label_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's labels with a one-minute horizon and compare their forecast difficulty with the rest."""
    return dataset.summarize_label_horizons(inputs.load_series(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each symbol's bars and assign the first 80 percent to train and the rest to test."""
    split = dataset.split_each_series(inputs.load_series(spark, data_dir).only())
    return split.rows.select(*BAR_KEY, "row_no", "series_rows", "split")


def time_cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bars at a global cutoff time, so that train and test periods do not overlap across symbols."""
    split = dataset.split_at_global_cutoff(inputs.load_series(spark, data_dir))
    return split.select(*BAR_KEY, "cutoff", "split", "label_crosses")


def training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write features and labels to independently readable ``train`` and ``test`` partitions."""
    examples = inputs.load_labelled_examples(spark, data_dir).select(
        *BAR_KEY, *FEATURES, "label", "split"
    )
    return VersionedTable(resolve_output_folder(spark, output), col("split")).replace(
        examples, compact=False
    )


def naive_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error of the no-change baseline, per symbol and overall."""
    labelled = dataset.with_label(
        dataset.split_each_series(inputs.load_series(spark, data_dir).only("close"))
    )
    return no_change_error(
        dataset.get_holdout_rows(labelled).where(col("label").isNotNull())
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 256 equal-frequency bins for each training feature."""
    return dataset.approximate_bin_edges(
        dataset.get_training_rows(inputs.load_labelled_examples(spark, data_dir))
    )
