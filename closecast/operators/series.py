"""Window calculations over ordered series, chunked to avoid data skew.

``Window.partitionBy(symbol)`` would send a symbol with a third of all rows to a single task. A :class:`ChunkedSeries`
splits each symbol into consecutive chunks that are processed in parallel. Only a few rows per chunk, its boundary rows
or its aggregates, go through a per-symbol window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from closecast.functions.indicators import CLOSE_WINDOW, PriceWindow
from closecast.functions.times import day_period_index
from closecast.operators.rows import with_columns_computed_once
from closecast.schemas import SYMBOL
from closecast.sources.folders import materialize

CHUNK = "_chunk"
CHUNK_DAYS = 7
CHUNK_EVENTS = 50_000

_CANDIDATES_PER_CUT = 8


@dataclass(frozen=True)
class ChunkedSeries:
    """One ordered series per symbol, with a chunk ID that is non-decreasing within each series.

    ``is_cut`` is false when every series is known to fit in one chunk, so cross-chunk processing can be skipped.
    """

    chunked: DataFrame
    order: tuple[str, ...]
    is_cut: bool = True

    @classmethod
    def on_grid(
        cls,
        df: DataFrame,
        time_col: str = "timestamp",
        tiebreakers: Sequence[str] = (),
        chunk_days: int = CHUNK_DAYS,
    ) -> ChunkedSeries:
        """Chunk a series with one row per symbol and time interval, or a small fixed number ordered by ``tiebreakers``.

        The date range bounds the chunk size: a week holds at most 10,080 minute bars.
        """
        return cls(
            df.withColumn(CHUNK, day_period_index(time_col, chunk_days)),
            (time_col, *tiebreakers),
        )

    @classmethod
    def of_events(
        cls, df: DataFrame, order: Sequence[str], chunk_rows: int = CHUNK_EVENTS
    ) -> ChunkedSeries:
        """Chunk events by the unique sort key ``order``, whose first column is a timestamp that may have ties.

        Each symbol and day forms one chunk, unless it has more than about ``chunk_rows`` events. One pass over the keys
        builds a table of boundaries for such days. It is joined to the rows to assign chunks by binary search.
        """
        dated = df.withColumn("_day", day_period_index(order[0], 1))
        boundaries = materialize(_sample_chunk_boundaries(dated, order, chunk_rows))
        max_boundaries = boundaries.agg(zeroifnull(F.max(size("_cuts")))).collect()[0][
            0
        ]
        chunked = dated.join(boundaries, [SYMBOL, "_day"], "left").withColumn(
            CHUNK, lit(0)
        )
        for power in reversed(range(max_boundaries.bit_length())):
            candidate_chunk = col(CHUNK) + 2**power
            reaches_boundary = get("_cuts", candidate_chunk - 1) <= struct(*order)
            chunked = chunked.withColumn(
                CHUNK, when(reaches_boundary, candidate_chunk).otherwise(col(CHUNK))
            )
        return cls(
            chunked.select(
                *df.columns, (shiftleft("_day", 32) + col(CHUNK)).alias(CHUNK)
            ),
            tuple(order),
        )

    @classmethod
    def of_offsets(
        cls,
        df: DataFrame,
        flag_col: str,
        offset_col: str,
        message_count: int,
        chunk_rows: int = CHUNK_EVENTS,
    ) -> ChunkedSeries:
        """Chunk ``message_count`` messages by offset range, ordered by their unique offsets.

        The few rows per symbol where ``flag_col`` is false sort before the messages.
        """
        chunk_id = expr(
            f"IF(`{flag_col}`, `{offset_col}` div {chunk_rows}, {-(2**63)})"
        )
        is_cut = message_count > chunk_rows
        return cls(
            df.withColumn(CHUNK, chunk_id if is_cut else lit(0)),
            (flag_col, offset_col),
            is_cut,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame without the chunk ID column."""
        return self.chunked.drop(CHUNK)

    @property
    def within_chunk(self) -> WindowSpec:
        return Window.partitionBy(SYMBOL, CHUNK).orderBy(*self.order)

    def with_columns(self, columns: dict[str, Column]) -> ChunkedSeries:
        return replace(self, chunked=self.chunked.withColumns(columns))

    def only(self, *names: str) -> ChunkedSeries:
        """Select the named columns along with the symbol, order and chunk ID columns."""
        return replace(
            self, chunked=self.chunked.select(SYMBOL, *self.order, *names, CHUNK)
        )

    def where(self, condition: Column) -> ChunkedSeries:
        return replace(self, chunked=self.chunked.where(condition))

    def windowed(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int,
        after: int = 0,
    ) -> ChunkedSeries:
        """Add window columns that look at most ``before`` rows back and ``after`` rows ahead."""
        return self.over_window(
            lambda df, window: df.withColumns(build_columns(window)), before, after
        )

    def with_neighbours(self, prices: PriceWindow = CLOSE_WINDOW) -> ChunkedSeries:
        """Add the helper columns from which ``prices`` computes indicators and labels."""
        return self.windowed(prices.neighbours, before=prices.lookback, after=1)

    def over_window(
        self,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int,
        after: int = 0,
    ) -> ChunkedSeries:
        """Apply ``transform`` to add columns that depend on at most ``before`` preceding and ``after`` following rows.

        The result is equivalent to using one window per symbol. Rows whose frame fits within their chunk are computed
        there. The rest use a per-symbol window over the boundary regions, which exclude the middle of every chunk.
        """
        if not self.is_cut:
            return replace(self, chunked=transform(self.chunked, self.within_chunk))

        def frame_fits(preceding: int, following: int) -> Column:
            first, last = (
                lead(self.order[0], offset).over(self.within_chunk)
                for offset in (-preceding, following)
            )
            return first.isNotNull() & last.isNotNull()

        # Repartition before branching so that Spark reuses one shuffle for both branches.
        chunks = self.chunked.repartition(SYMBOL, CHUNK)
        margin = before + after
        interior = (
            transform(chunks, self.within_chunk)
            .withColumn("_deep", frame_fits(before, after))
            .where("_deep")
        )
        flagged = chunks.withColumns(
            {"_deep": frame_fits(before, after), "_middle": frame_fits(margin, margin)}
        )
        boundary_regions = flagged.where("NOT _middle").drop("_middle")
        boundary_rows = transform(
            boundary_regions, Window.partitionBy(SYMBOL).orderBy(*self.order)
        ).where("NOT _deep")
        return replace(self, chunked=interior.unionByName(boundary_rows).drop("_deep"))

    def numbered(self) -> ChunkedSeries:
        """Add ``row_no``, the 1-based row number within each series, and ``series_rows``, the series' row count."""
        aggregates = [count("*").alias("count")]
        carryover = {
            "_before": zeroifnull(F.sum("count").over(preceding_chunks_window())),
            "_length": F.sum("count").over(Window.partitionBy(SYMBOL)),
        }
        row_no = col("_before") + row_number().over(self.within_chunk)
        return self._carry(
            aggregates, carryover, {"row_no": row_no, "series_rows": col("_length")}
        )

    def running_max(self, name: str, value: Column) -> ChunkedSeries:
        """Add the running maximum of ``value`` within each series, ignoring nulls."""
        chunk_max = F.max(value).over(self._so_far)
        if not self.is_cut:
            return self.with_columns({name: chunk_max})
        aggregates = [F.max(value).alias("_peak")]
        carryover = {"_before": F.max("_peak").over(preceding_chunks_window())}
        return self._carry(
            aggregates, carryover, {name: greatest("_before", chunk_max)}
        )

    def sum_after_first(self, name: str, value: Column) -> ChunkedSeries:
        """Add the running sum of ``value`` starting at the second row of each series; the first row gets 0."""
        is_chunk_start = row_number().over(self.within_chunk) == 1
        chunk_sum = F.sum(when(is_chunk_start, 0).otherwise(value)).over(self._so_far)
        if not self.is_cut:
            return self.with_columns({name: chunk_sum})
        first, total = col("_first"), col("_total")
        aggregates = [
            min_by(value, struct(*self.order)).alias("_first"),
            F.sum(value).alias("_total"),
        ]
        prior_sum = F.sum(total).over(preceding_chunks_window()) - F.first(first).over(
            preceding_chunks_window()
        )
        return self._carry(
            aggregates,
            {"_opening": zeroifnull(prior_sum + first)},
            {name: col("_opening") + chunk_sum},
        )

    @property
    def _so_far(self) -> WindowSpec:
        return self.within_chunk.rowsBetween(Window.unboundedPreceding, 0)

    def _carry(
        self,
        aggregates: Sequence[Column],
        carryover: dict[str, Column],
        columns: dict[str, Column],
    ) -> ChunkedSeries:
        """Compute ``carryover`` from per-chunk ``aggregates``, join it back to the rows, and add ``columns``.

        The aggregation reuses the rows' shuffle. That requires both branches to read the same columns from the shuffle,
        so no columns are pruned here; callers should select what they need beforehand.
        """
        non_key_columns = {
            name: col(name)
            for name in self.chunked.columns
            if name not in (SYMBOL, CHUNK)
        }
        # A nullable join key would make Spark push a filter, with the key's whole expression, down into one branch.
        keyed = self.chunked.withColumn(CHUNK, coalesce(CHUNK, lit(0)))
        chunks = with_columns_computed_once(
            keyed.repartition(SYMBOL, CHUNK), non_key_columns
        )
        per_chunk = (
            chunks.groupBy(SYMBOL, CHUNK)
            .agg(*aggregates)
            .withColumns(carryover)
            .select(SYMBOL, CHUNK, *carryover)
        )
        joined = chunks.join(per_chunk, [SYMBOL, CHUNK])
        return replace(self, chunked=joined.withColumns(columns).drop(*carryover))

    def runs_within_chunks(
        self, starts_run: Callable[[WindowSpec], Column], aggregates: Sequence[Column]
    ) -> ChunkedSeries:
        """Aggregate each run of consecutive rows into one row, splitting runs at chunk boundaries.

        ``starts_run`` compares a row with those before it; null counts as true. ``aggregates`` must be aliased to their
        input column names and include the order columns, so that the output can be aggregated again.
        """
        runs = _aggregate_runs(
            self.chunked, [SYMBOL, CHUNK], self.order, starts_run, aggregates
        )
        return replace(self, chunked=runs)

    def join_cut_runs(
        self, starts_run: Callable[[WindowSpec], Column], aggregates: Sequence[Column]
    ) -> DataFrame:
        """Merge the runs split by :meth:`runs_within_chunks`. Only a chunk's first and last runs can be merged."""
        is_inner = (
            lag(CHUNK).over(self.within_chunk).isNotNull()
            & lead(CHUNK).over(self.within_chunk).isNotNull()
        )
        runs = self.chunked.withColumn("_inner", is_inner)

        def starts_merged_run(window: WindowSpec) -> Column:
            return (lag(CHUNK).over(window) == col(CHUNK)) | starts_run(window)

        merged = _aggregate_runs(
            runs.where(~col("_inner")),
            [SYMBOL],
            self.order,
            starts_merged_run,
            aggregates,
        )
        return merged.unionByName(runs.where("_inner").select(merged.columns))


def preceding_chunks_window() -> WindowSpec:
    """Return a window over all preceding chunks of the same symbol, for a table with one row per chunk."""
    return (
        Window.partitionBy(SYMBOL)
        .orderBy(CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sample_chunk_boundaries(
    df: DataFrame, order: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Return chunk start keys for high-volume days, keeping every eighth hash-sampled key to balance chunk sizes."""
    is_sampled = (
        pmod(xxhash64(SYMBOL, *order), lit(max(1, chunk_rows // _CANDIDATES_PER_CUT)))
        == 0
    )
    row_no = row_number().over(Window.partitionBy(SYMBOL, "_day").orderBy(*order))
    boundaries = (
        df.where(is_sampled)
        .withColumn("_number", row_no)
        .where(col("_number") % _CANDIDATES_PER_CUT == 0)
    )
    return boundaries.groupBy(SYMBOL, "_day").agg(
        sort_array(collect_list(struct(*order))).alias("_cuts")
    )


def _aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    starts_run: Callable[[WindowSpec], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    flagged = df.withColumn("_starts", coalesce(starts_run(window), lit(True)))
    numbered = flagged.withColumn("_run", count_if("_starts").over(window))
    return numbered.groupBy(*keys, "_run").agg(*aggregates).drop("_run")
