"""Incrementally update the stored bar tables with new, late-arriving and corrected bars from nightly loads."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, least, lit, to_date, when

from closecast.functions.indicators import CLOSE_WINDOW, LOOKBACK
from closecast.operators.dataset import with_indicators_and_label
from closecast.operators.history import get_current_bars, is_usable_bar, latest_versions
from closecast.operators.rows import max_row_per_key
from closecast.operators.series import ChunkedSeries
from closecast.schemas import BAR_KEY, INDICATORS, INPUT_SCHEMAS, SYMBOL
from closecast.session import run_concurrently
from closecast.sources.folders import Folder, staged
from closecast.sources.stored import AppendTable, VersionedTable, by_day

# A changed bar affects the label of the previous bar and the indicators of the next LOOKBACK bars. Recomputing
# those requires this many bars on either side of the change.
_CONTEXT_BARS = LOOKBACK + 1


class BarStore:
    """Stores the current version of each bar, partitioned by day, and quarantines unusable rows."""

    def __init__(self, folder: Folder):
        self.bars = VersionedTable(folder / "bars", by_day("timestamp"))
        self.unusable = AppendTable(folder / "unusable", INPUT_SCHEMAS["bar_history"])

    def load(self, batch_df: DataFrame, load_id: int) -> None:
        """Upsert a batch, rewriting only the affected day partitions. Loads are idempotent and order-independent."""
        writes = [
            lambda: self.bars.merge(batch_df.where(is_usable_bar()), latest_versions),
            lambda: self.unusable.append(batch_df.where(~is_usable_bar()), load_id),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    def read(self) -> DataFrame:
        bars = self.bars.read()
        return bars.select(
            *BAR_KEY, *(name for name in bars.columns if name not in BAR_KEY)
        )


class FeatureStore:
    """Stores each current bar with its indicators and label, partitioned by day.

    Each row also records the table versions in which its bar was inserted, last corrected and last computed. A small
    calendar table of bar counts per symbol and day locates neighbouring bars, so updates avoid a full table scan.
    """

    _STAMPS = ("inserted_in", "corrected_in")
    _BAR = (*BAR_KEY, "bar_id", "close")

    def __init__(self, folder: Folder):
        self.table = VersionedTable(folder / "bars", by_day("timestamp"))
        self._calendar = VersionedTable(folder / "calendar")

    def update(self, batch_df: DataFrame) -> None:
        """Upsert a batch, recomputing features only for the affected bars. Replaying a batch is a no-op."""
        version = lit(self.table.version() + 1)
        incoming_bars = get_current_bars(batch_df).select(
            *self._BAR, *(version.alias(name) for name in self._STAMPS)
        )
        if self.table.is_empty():
            self._calendar.replace(_update_daily_counts(incoming_bars, version))
            features = with_indicators_and_label(ChunkedSeries.on_grid(incoming_bars))
            self.table.replace(
                features.withColumn("computed_in", version), self._notes()
            )
            return
        with staged(
            self._changes(incoming_bars, self.table.read_beside(batch_df))
        ) as changes:
            if changes.isEmpty():
                return
            stored_calendar = self._calendar.read(self.table.notes()["calendar"])
            calendar = self._calendar.replace(
                _update_daily_counts(changes, version, stored_calendar)
            )
            features = self._recompute_near(changes, _get_affected_days(calendar))
            with staged(features.withColumn("computed_in", version)) as updates:
                self.table.merge(
                    updates,
                    lambda df: max_row_per_key(df, BAR_KEY, "computed_in"),
                    notes=self._notes(),
                )

    def _notes(self) -> dict[str, int]:
        """Return commit metadata that pins the calendar version, so one left by an interrupted update is never read."""
        return {"calendar": self._calendar.version()}

    def read(self, since_version: int) -> DataFrame:
        """Read the table, with ``bar_state`` marking each bar as inserted, corrected or kept since ``since_version``."""
        bar_state = (
            when(col("inserted_in") > since_version, "inserted")
            .when(col("corrected_in") > since_version, "corrected")
            .otherwise("kept")
        )
        return self.table.read().select(
            *self._BAR, *INDICATORS, "label", bar_state.alias("bar_state")
        )

    def _changes(self, incoming_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
        """Return the incoming bars that are new or supersede a stored version."""
        stored_versions = stored_bars.select(
            *BAR_KEY,
            col("bar_id").alias("_stored_id"),
            col("inserted_in").alias("_stored_in")
        )
        return (
            incoming_bars.join(stored_versions, list(BAR_KEY), "left")
            .where(col("_stored_id").isNull() | (col("bar_id") > col("_stored_id")))
            .withColumn("inserted_in", coalesce("_stored_in", "inserted_in"))
            .select(incoming_bars.columns)
        )

    def _recompute_near(
        self, changes: DataFrame, affected_days: DataFrame
    ) -> DataFrame:
        """Recompute indicators and labels for the changed bars and the bars in ``affected_days`` that depend on them."""
        context_bars = (
            self.table.read_beside(affected_days.select(col("_day").alias("timestamp")))
            .withColumn("_day", to_date("timestamp"))
            .join(affected_days, [SYMBOL, "_day"], "left_semi")
            .select(*changes.columns, lit(False).alias("_changed"))
        )
        merged_bars = latest_versions(
            context_bars.union(changes.withColumn("_changed", lit(True)))
        )

        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            is_affected = F.max("_changed").over(window.rowsBetween(-LOOKBACK, 1))
            return CLOSE_WINDOW.neighbours(window) | {"_affected": is_affected}

        affected_bars = (
            ChunkedSeries.on_grid(merged_bars)
            .windowed(build_window_columns, before=LOOKBACK, after=1)
            .rows.where("_affected")
        )
        features = affected_bars.withColumns(
            CLOSE_WINDOW.model_indicators() | {"label": CLOSE_WINDOW.label()}
        )
        return features.drop("_changed", "_affected", *CLOSE_WINDOW.helpers)


def _update_daily_counts(
    changes: DataFrame, version: Column, stored_calendar: DataFrame | None = None
) -> DataFrame:
    """Return the calendar with ``changes`` applied: a ``bars`` count and a ``changed`` flag per symbol and day."""
    is_new = (col("inserted_in") == version).cast("bigint")
    counts = changes.select(
        SYMBOL, to_date("timestamp").alias("_day"), is_new.alias("bars")
    )
    counts = counts.withColumn("changed", lit(True))
    if stored_calendar is not None:
        counts = counts.unionByName(stored_calendar.withColumn("changed", lit(False)))
    return counts.groupBy(SYMBOL, "_day").agg(
        F.sum("bars").alias("bars"), F.max("changed").alias("changed")
    )


def _get_affected_days(calendar: DataFrame) -> DataFrame:
    """Return each symbol's changed days and the days within ``_CONTEXT_BARS`` bars of one, regardless of date gaps."""

    def count_bars_since_change(order_by: Column) -> Column:
        window = Window.partitionBy(SYMBOL).orderBy(order_by)
        cumulative_bars = F.sum("bars").over(window)
        return (
            cumulative_bars
            - col("bars")
            - F.max(when(col("changed"), cumulative_bars)).over(window)
        )

    distance = least(
        count_bars_since_change(asc("_day")), count_bars_since_change(desc("_day"))
    )
    return (
        calendar.withColumn("distance", distance)
        .where(col("distance") < _CONTEXT_BARS)
        .select(SYMBOL, "_day")
    )
