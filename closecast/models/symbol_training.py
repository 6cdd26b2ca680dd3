"""Distributed training of one random forest per symbol.

Each symbol's rows are hash-partitioned into blocks of bounded size, and its trees are built level by level from
per-block histograms. For multi-block symbols, Spark aggregates the histograms at each level. For single-block symbols,
the histograms are already complete and are not shuffled, as they are far larger than the rows. Bootstrap weights are
hashed from the row key and labels are quantized to integers before summing, so every tree samples from all of its
symbol's rows and the result is independent of the partitioning.
"""

import math
import sys
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    expr,
    pmod,
    rint,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from closecast.functions.numbers import ceil_fraction
from closecast.models import splits
from closecast.models.growth import (
    BLOCK,
    Recipe,
    Scale,
    grown_trees,
    node_table,
    packed_block,
    unpacked_trees,
)
from closecast.models.training import FITTED_NODE, ForestSettings
from closecast.operators.joins import salted_join_by_symbol
from closecast.schemas import BAR_KEY, SYMBOL
from closecast.sources.folders import cached, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 50_000

# Number of quantization steps across a symbol's label range.
_LABEL_QUANTIZATION_STEPS = 2.0**30
_SYMBOLS_PER_TASK = 8
_NODE_SCHEMA = f"{FITTED_NODE}, {SYMBOL} string"


def bootstrap_weights(settings: ForestSettings) -> Column:
    """Return a row's Poisson(1) bootstrap weight for each tree, hashed from the seed, tree number and row key."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(10))
    when_clauses = " ".join(
        f"WHEN lot < {int(probability * 2**32)}L THEN {k}Y"
        for k, probability in enumerate(cdf)
    )
    hash_expr = (
        f"shiftrightunsigned(xxhash64({settings.seed}, tree, {', '.join(BAR_KEY)}), 32)"
    )
    tree_hashes_expr = (
        f"transform(sequence(1, {settings.num_trees}), tree -> {hash_expr})"
    )
    return expr(
        f"transform({tree_hashes_expr}, lot -> CASE {when_clauses} ELSE 10Y END)"
    )


def fit_forest_per_symbol(
    train_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit a forest per symbol and return its nodes. A tree with an empty bootstrap sample predicts the mean label.

    Single-block forests are trained lazily, so materialize the result before using it more than once.
    """
    stats = materialize(_compute_symbol_stats(train_df, settings, block_rows))
    is_large = col("_blocks") > 1
    num_small, large_blocks = stats.agg(
        count_if(~is_large), F.sum(when(is_large, col("_blocks")))
    ).collect()[0]
    # Training is compute-heavy relative to its input, so partitions must not be coalesced by input size.
    num_partitions = max(
        train_df.sparkSession.sparkContext.defaultParallelism,
        num_small // _SYMBOLS_PER_TASK,
    )
    nodes = _fit_single_blocks(
        _cogroup_blocks(train_df, stats.where(~is_large), settings, num_partitions),
        settings,
    )
    if not large_blocks:
        return nodes
    large_stats = stats.where(is_large)
    return nodes.union(
        _fit_across_blocks(
            _cogroup_blocks(train_df, large_stats, settings, 2 * large_blocks),
            large_stats,
            settings,
        )
    )


def _compute_symbol_stats(
    train_df: DataFrame, settings: ForestSettings, block_rows: int
) -> DataFrame:
    """Compute each symbol's block count, label range and mean, and feature bin edges."""
    percentiles = ", ".join(
        f"{edge / settings.max_symbol_bins}D"
        for edge in range(1, settings.max_symbol_bins)
    )
    edges = (
        expr(f"percentile_approx(double(`{name}`), array({percentiles}))")
        for name in settings.features
    )
    return train_df.groupBy(SYMBOL).agg(
        ceil_fraction(count("*"), 1, block_rows).alias("_blocks"),
        F.min(settings.target).alias("_low"),
        F.max(settings.target).alias("_high"),
        avg(settings.target).alias("_mean"),
        concat(*edges).alias("_edges"),
    )


def _cogroup_blocks(
    train_df: DataFrame, stats: DataFrame, settings: ForestSettings, num_partitions: int
) -> PandasCogroupedOps:
    """Cogroup each block of training rows with its symbol's statistics, for the symbols in ``stats``."""
    step_size = (col("_high") - col("_low")) / _LABEL_QUANTIZATION_STEPS
    rows = salted_join_by_symbol(
        train_df, stats.drop("_edges"), spread_by=["timestamp"]
    ).select(
        SYMBOL,
        pmod(xxhash64("timestamp"), "_blocks").alias("block"),
        array(*settings.features).cast("array<double>").alias("point"),
        zeroifnull(
            rint(try_divide(col(settings.target) - col("_low"), step_size))
        ).alias("label"),
        bootstrap_weights(settings).alias("weights"),
    )
    block_stats = stats.withColumn("block", expr("explode(sequence(0L, _blocks - 1))"))
    blocks, grouped_stats = (
        df.repartition(num_partitions, SYMBOL, "block").groupBy(SYMBOL, "block")
        for df in (rows, block_stats)
    )
    return blocks.cogroup(grouped_stats)


def _fit_single_blocks(
    blocks: PandasCogroupedOps, settings: ForestSettings
) -> DataFrame:
    bin_count = settings.max_symbol_bins
    max_depth = settings.max_depth

    def fit_block(rows: pa.Table, stats: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({})
        scale = _build_scale(stats, bin_count)
        bins, labels, weights = _bin_rows(rows, scale)
        block = splits.Block(bins, labels, bin_count)
        trees = {
            tree_id: splits.grow_in_block(block, tree_weights, max_depth)
            for tree_id, tree_weights in enumerate(weights)
        }
        return _with_symbol(node_table(trees, scale), stats)

    return blocks.applyInArrow(fit_block, _NODE_SCHEMA)


def _fit_across_blocks(
    blocks: PandasCogroupedOps, stats_df: DataFrame, settings: ForestSettings
) -> DataFrame:
    bin_count = settings.max_symbol_bins
    weight_fn = partial(_get_tree_weights, num_trees=settings.num_trees)
    config = Recipe(
        settings.num_trees,
        settings.max_depth,
        range(len(settings.features)),
        bin_count,
        weight_fn,
    )

    def pack(rows: pa.Table, stats: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({})
        return pa.table(
            packed_block(
                stats[SYMBOL][0].as_py(),
                *_bin_rows(rows, _build_scale(stats, bin_count)),
            )
        )

    def unpack(trees: pa.Table, stats: pa.Table) -> pa.Table:
        if not trees.num_rows:
            return pa.table({})
        return _with_symbol(
            node_table(unpacked_trees(trees), _build_scale(stats, bin_count)), stats
        )

    with cached(blocks.applyInArrow(pack, BLOCK)) as packed, grown_trees(
        packed, config
    ) as trees:
        return materialize(
            trees.groupBy("forest")
            .cogroup(stats_df.groupBy(SYMBOL))
            .applyInArrow(unpack, _NODE_SCHEMA)
        )


def _build_scale(stats: pa.Table, bin_count: int) -> Scale:
    edges, low, high, mean = (
        stats[name][0].as_py() for name in ("_edges", "_low", "_high", "_mean")
    )
    return Scale(
        np.reshape(edges, (-1, bin_count - 1)),
        low,
        (high - low) / _LABEL_QUANTIZATION_STEPS,
        low,
        high,
        mean,
    )


def _bin_rows(
    rows: pa.Table, scale: Scale
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows' bin indices per feature, labels, and bootstrap weights per tree."""
    features, weights = (
        pc.list_flatten(rows[name]).to_numpy().reshape(len(rows), -1)
        for name in ("point", "weights")
    )
    return (
        splits.bin_numbers(scale.edges, features),
        rows["label"].to_numpy(),
        np.ascontiguousarray(weights.T),
    )


def _get_tree_weights(
    draws: bytes, tree_id: int, rows: np.ndarray, num_trees: int
) -> np.ndarray:
    return np.frombuffer(draws, np.int8).reshape(num_trees, -1)[tree_id].take(rows)


def _with_symbol(nodes: pa.Table, stats: pa.Table) -> pa.Table:
    return nodes.append_column(SYMBOL, pa.repeat(stats[SYMBOL][0], len(nodes)))
