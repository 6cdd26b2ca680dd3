"""Ingestion and data quality jobs for the vendor's bar history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from closecast.functions.times import micros_since_origin
from closecast.operators import quality
from closecast.operators.dataset import with_indicators_and_label
from closecast.operators.history import merge_streamed_bars
from closecast.operators.messages import (
    filter_accepted,
    decode_with_bar_time,
    filter_rejected,
    clear_accepted_payloads,
)
from closecast.operators.ranks import nth_smallest
from closecast.operators.refresh import BarStore, FeatureStore
from closecast.operators.series import ChunkedSeries
from closecast.plans import inputs
from closecast.schemas import BAR_MESSAGE
from closecast.sources.folders import resolve_output_folder, staged
from closecast.sources.stored import VersionedTable
from closecast.sources.tables import read_table


def _split_by_load(history: DataFrame, parts: list[int], whole: int) -> list[DataFrame]:
    """Split the history, oldest load first, after ``floor(k * part / whole)`` of its k loads for each of ``parts``."""
    load_time = micros_since_origin("loaded_at")
    with staged(history.select("loaded_at").distinct()) as loads:
        cutoffs = [
            nth_smallest(
                loads, load_time, lambda count, part=part: count * part // whole + 1
            )
            for part in parts
        ]
    batch_index = sum((load_time >= lit(cutoff)).cast("int") for cutoff in cutoffs)
    return [history.where(batch_index == index) for index in range(len(parts) + 1)]


def bar_history_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the loads in three batches into a table with one bar per symbol and minute.

    The last batch is applied twice to simulate a retry of a nightly job.
    """
    store = BarStore(resolve_output_folder(spark, output))
    batches = list(
        enumerate(_split_by_load(read_table(spark, data_dir, "bar_history"), [1, 2], 3))
    )
    for load_id, batch in [*batches, batches[-1]]:
        store.load(batch, load_id)
    return store.read()


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write indicators and labels for the first three quarters of the loads, then apply the rest incrementally."""
    store = FeatureStore(resolve_output_folder(spark, output))
    old_loads, new_loads = _split_by_load(
        read_table(spark, data_dir, "bar_history"), [3], 4
    )
    store.update(old_loads)
    store.update(new_loads)
    return store.read(since_version=1)


def consolidate_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a labelled history for retraining, filling gaps in the vendor's bars with streamed bars."""
    folder = resolve_output_folder(spark, output)
    messages = read_table(spark, data_dir, "bar_messages")
    with staged(
        clear_accepted_payloads(decode_with_bar_time(messages, BAR_MESSAGE))
    ) as decoded:
        VersionedTable(folder / "rejects").replace(filter_rejected(decoded))
        bars = merge_streamed_bars(
            read_table(spark, data_dir, "bar_history"), filter_accepted(decoded)
        )
        labelled = with_indicators_and_label(ChunkedSeries.on_grid(bars))
        columns = *BAR_MESSAGE.fields, "label", "origin", "source_id"
        return VersionedTable(folder / "history").replace(labelled.select(*columns))


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid, corrected and implausible bars per symbol."""
    return quality.build_quality_report(read_table(spark, data_dir, "bar_history"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing minutes within trading days, where the label horizon exceeds one minute."""
    return quality.find_gaps(inputs.bars(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that deviate from the centered five-bar median by more than ten percent."""
    return quality.detect_spikes(inputs.load_series(spark, data_dir))


def bar_tick_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vendor's bars with closes derived from trades, per symbol and day."""
    return quality.reconcile_with_trades(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "trade_ticks")
    )
