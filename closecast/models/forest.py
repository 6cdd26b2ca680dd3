"""Inference for random forests stored as DataFrames of tree nodes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    stddev_pop,
)

from closecast.functions.numbers import ceil_fraction
from closecast.models import trees
from closecast.schemas import FEATURES

# Broadcast threshold, about 40 MB. For reference, 100 trees of depth 10 have at most 204,700 nodes.
MAX_BROADCAST_NODES = 1_000_000

# The uncertainty band excludes 1 / BAND_PARTS of the tree predictions in each tail.
BAND_PARTS = 20

_JOIN_SALTS = 16


class ModelUnavailable(RuntimeError):
    """No model has been published, or the published one cannot be read."""


class Forest:
    """A random forest whose nodes follow ``schemas.TREE_NODE_SCHEMA``, with ``feature_index`` indexing ``features``.

    A typical forest is broadcast once and traversed in Arrow batches, so scoring needs no shuffle. A forest with more
    than ``max_broadcast_nodes`` nodes stays distributed and is traversed with one join per tree level.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Sequence[str] = FEATURES,
        version: int | None = None,
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    ):
        self.nodes = nodes
        self.features = tuple(features)
        self.version = version
        self._max_broadcast_nodes = max_broadcast_nodes
        self._walks: dict[str, Column] = {}

    @cached_property
    def _packed(self) -> Broadcast | None:
        nodes = (
            self.nodes.select(*trees.TRAVERSAL_COLUMNS)
            .limit(self._max_broadcast_nodes + 1)
            .toArrow()
        )
        if not nodes.num_rows:
            raise ModelUnavailable("the forest has no trees")
        if nodes.num_rows > self._max_broadcast_nodes:
            return None
        return self.nodes.sparkSession.sparkContext.broadcast(trees.pack_nodes(nodes))

    def load(self) -> Forest:
        """Load the nodes eagerly instead of on first use."""
        _ = self._packed
        return self

    def unload(self) -> None:
        """Unpersist the broadcast nodes from the executors. They are reloaded on next use."""
        if broadcast_forest := self.__dict__.pop("_packed", None):
            broadcast_forest.unpersist()
        self._walks.clear()

    def predict(self, df: DataFrame, output_col: str = "predicted_price") -> DataFrame:
        """Add a prediction column holding each row's mean leaf value across all trees."""
        if self._packed is None:
            return self._walk_by_joins(df, {output_col: avg("_value")})
        return self._walk_in_tasks(
            df,
            [output_col],
            lambda forest, matrix: trees.predict(forest, matrix)[None, :],
        )

    def predict_with_spread(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_price`` and its dispersion across trees: ``tree_stddev``, ``band_low`` and ``band_high``."""
        quantiles = {"band_low": 1, "band_high": BAND_PARTS - 1}
        if self._packed is None:
            sorted_values = sort_array(collect_list("_value"))
            bounds = {
                name: sorted_values[ceil_fraction(count("*"), k, BAND_PARTS) - 1]
                for name, k in quantiles.items()
            }
            moments = {
                "predicted_price": avg("_value"),
                "tree_stddev": stddev_pop("_value"),
            }
            return self._walk_by_joins(df, moments | bounds)

        def summarize(values: np.ndarray) -> np.ndarray:
            ranks = [(k * len(values) - 1) // BAND_PARTS for k in quantiles.values()]
            mean = trees.mean_over_trees(values)
            return np.vstack(
                [
                    mean,
                    np.sqrt(((values - mean) ** 2).mean(axis=0)),
                    np.sort(values, axis=0)[ranks],
                ]
            )

        def compute_stats(
            forest: dict[str, np.ndarray], matrix: np.ndarray
        ) -> np.ndarray:
            return np.hstack(
                [
                    summarize(forest["value"].take(leaves))
                    for leaves in trees.iter_leaf_indices(forest, matrix)
                ]
            )

        return self._walk_in_tasks(
            df, ["predicted_price", "tree_stddev", *quantiles], compute_stats
        )

    def contributions(self, df: DataFrame) -> DataFrame:
        """Add ``contributions``: how much each feature's splits shift the prediction from the mean root value."""
        contribution_cols = [f"_credit_{index}" for index in range(len(self.features))]

        def compute_contributions(
            forest: dict[str, np.ndarray], matrix: np.ndarray
        ) -> np.ndarray:
            contribs = trees.compute_path_contributions(forest, matrix.shape[1])
            return np.vstack(
                [
                    contribs.take(leaves, axis=0).mean(axis=0)
                    for leaves in trees.iter_leaf_indices(forest, matrix)
                ]
            ).T

        if self._packed is None:
            contributions_df = self._walk_by_joins(
                df, {name: avg(name) for name in contribution_cols}
            )
        else:
            contributions_df = self._walk_in_tasks(
                df, contribution_cols, compute_contributions
            )
        return contributions_df.withColumn(
            "contributions", array(*contribution_cols)
        ).drop(*contribution_cols)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared-error reduction, averaged over trees with at least one split.

        Only applies to fitted forests.
        """
        gains = (
            self.nodes.where("gain > 0")
            .groupBy("tree_id", "feature_index")
            .agg(F.sum("gain").alias("gain"))
        )
        gain_share = col("gain") / F.sum("gain").over(Window.partitionBy("tree_id"))
        totals = dict(
            gains.withColumn("share", gain_share)
            .groupBy("feature_index")
            .sum("share")
            .collect()
        )
        grand_total = sum(totals.values()) or 1.0
        return {
            name: totals.get(index, 0.0) / grand_total
            for index, name in enumerate(self.features)
        }

    def _walk_in_tasks(
        self,
        df: DataFrame,
        output_cols: list[str],
        score_fn: Callable[[dict[str, np.ndarray], np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Add ``output_cols`` using the broadcast forest. ``score_fn`` returns one matrix row per output column."""
        broadcast_forest = self._packed
        schema = ", ".join(f"`{name}` double" for name in output_cols)

        def walk_forest(*features: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                list(score_fn(broadcast_forest.value, trees.to_matrix(features))),
                output_cols,
            )

        if schema not in self._walks:
            # Marked non-deterministic only to prevent the optimizer from evaluating the UDF twice.
            traversal_udf = arrow_udf(walk_forest, schema).asNondeterministic()
            self._walks[schema] = traversal_udf(
                *(col(name).cast("double") for name in self.features)
            )
        passthrough_cols = [
            f"`{name}`" for name in df.columns if name not in output_cols
        ]
        return df.withColumn("_walk", self._walks[schema]).select(
            *passthrough_cols, "_walk.*"
        )

    def _walk_by_joins(self, df: DataFrame, agg_exprs: dict[str, Column]) -> DataFrame:
        """Add aggregates over the leaves of each distinct feature vector. Salting reduces join skew near the roots."""
        root_ids = (
            self.nodes.where("node_depth = 0")
            .agg(collect_list("node_id"))
            .collect()[0][0]
        )
        max_depth = self.nodes.agg(F.max("node_depth")).collect()[0][0]
        salted_nodes = self.nodes.select(
            *trees.TRAVERSAL_COLUMNS,
            explode(lit(list(range(_JOIN_SALTS)))).alias("_salt"),
        )
        contribution_cols = [f"_credit_{index}" for index in range(len(self.features))]

        df = df.withColumn("_point", array(*self.features).cast("array<double>"))
        paths = (
            df.select("_point")
            .distinct()
            .select(
                "_point",
                pmod(F.hash("_point"), lit(_JOIN_SALTS)).alias("_salt"),
                explode(lit(root_ids)).alias("node_id"),
                lit(-1).alias("_tested"),
                *(lit(0.0).alias(name) for name in ["_value", *contribution_cols]),
            )
        )
        contribution_exprs = [
            f"{name} + IF(_tested = {i}, node_value - _value, 0) AS {name}"
            for i, name in enumerate(contribution_cols)
        ]
        for _ in range(max_depth + 1):
            paths = paths.join(salted_nodes, ["node_id", "_salt"]).selectExpr(
                "_point",
                "_salt",
                "IF(_point[feature_index] <= threshold, left_id, right_id) AS node_id",
                "feature_index AS _tested",
                "node_value AS _value",
                *contribution_exprs,
            )
        aggregated = paths.groupBy("_point").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        return df.drop(*agg_exprs).join(aggregated, "_point").drop("_point")


def load_forests(forest_nodes: DataFrame) -> list[Forest]:
    """Return one forest per ``model_version`` in ``forest_nodes``, oldest first."""
    versions = sorted(
        version
        for (version,) in forest_nodes.select("model_version").distinct().collect()
    )
    if not versions:
        raise ModelUnavailable("the table of forests is empty")
    return [
        Forest(
            forest_nodes.where(col("model_version") == version).drop("model_version"),
            version=version,
        )
        for version in versions
    ]
