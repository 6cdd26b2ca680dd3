"""Per-symbol random forests. Their total size grows with the data, so they are joined to rows, never broadcast."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from closecast.functions.numbers import (
    ceil_fraction,
    mean_absolute_error,
    normalized_mae_percent,
)
from closecast.models import trees
from closecast.models.forest import Forest
from closecast.models.symbol_training import fit_forest_per_symbol
from closecast.models.training import ForestSettings
from closecast.operators.dataset import get_holdout_rows, get_training_rows
from closecast.operators.joins import salted_join_by_symbol
from closecast.schemas import SYMBOL
from closecast.sources.folders import Folder, materialize
from closecast.sources.stored import VersionedTable

ROWS_PER_TASK = 200_000


class SymbolForests:
    """Per-symbol forests, stored in one versioned table of tree nodes."""

    def __init__(self, folder: Folder):
        self._table = VersionedTable(folder)

    def fit(
        self, train_df: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> None:
        """Fit one forest per symbol in ``train_df``, replacing all stored forests."""
        self._table.replace(
            fit_forest_per_symbol(train_df, settings), {"features": settings.features}
        )

    def forest(self, symbol: str) -> Forest:
        """Load the forest for ``symbol``."""
        nodes = self._table.read().where(col(SYMBOL) == symbol).drop(SYMBOL)
        return Forest(nodes, self._table.notes()["features"]).load()

    def predict(self, df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
        """Add ``predicted_price`` using the forest for each row's symbol, or null if the symbol has no forest.

        Each symbol's rows are salted into groups of bounded size, and its forest is replicated to every group.
        """
        features = self._table.notes()["features"]
        salt_counts = df.groupBy(SYMBOL).agg(
            ceil_fraction(count("*"), 1, rows_per_task).alias("_slices")
        )
        # Materialize the short list of large symbols so Spark knows its size and can choose a broadcast join.
        large_symbols = materialize(salt_counts.where("_slices > 1"))
        num_salts = coalesce("_slices", lit(1))
        salted_rows = salted_join_by_symbol(
            df, large_symbols, spread_by=["timestamp"], how="left"
        ).select(*df.columns, pmod(xxhash64("timestamp"), num_salts).alias("_slice"))
        salted_nodes = (
            self._table.read()
            .join(large_symbols, SYMBOL, "left")
            .select(
                SYMBOL,
                *trees.TRAVERSAL_COLUMNS,
                explode(sequence(lit(0), num_salts - 1)).alias("_slice"),
            )
        )

        def score_group(group: pa.Table, nodes: pa.Table) -> pa.Table:
            prices = pa.nulls(group.num_rows, pa.float64())
            if group.num_rows and nodes.num_rows:
                prices = pa.array(
                    trees.predict(
                        trees.pack_nodes(nodes),
                        trees.to_matrix(group.select(features).columns),
                    )
                )
            return group.drop_columns("_slice").append_column("predicted_price", prices)

        output_schema = df.withColumn(
            "predicted_price", lit(None).cast("double")
        ).schema
        cogrouped = salted_rows.groupBy(SYMBOL, "_slice").cogroup(
            salted_nodes.groupBy(SYMBOL, "_slice")
        )
        return cogrouped.applyInArrow(score_group, output_schema)

    def evaluate(self, examples: DataFrame) -> DataFrame:
        """Return the training label range and test error metrics for each symbol with both training and test rows."""
        train_stats = (
            get_training_rows(examples)
            .groupBy(SYMBOL)
            .agg(
                count("*").alias("train_rows"),
                F.min("label").alias("label_min"),
                F.max("label").alias("label_max"),
            )
        )
        metrics = {
            "mean_label": avg("label"),
            "naive_mae": mean_absolute_error("close", "label"),
            "mae": mean_absolute_error("predicted_price", "label"),
            "mae_pct": normalized_mae_percent("predicted_price", "label"),
            "prediction_min": F.min("predicted_price"),
            "prediction_max": F.max("predicted_price"),
        }
        test_stats = (
            self.predict(get_holdout_rows(examples))
            .groupBy(SYMBOL)
            .agg(
                count("*").alias("test_rows"),
                *(metric.alias(name) for name, metric in metrics.items()),
            )
        )
        joined = train_stats.join(test_stats, SYMBOL)
        return joined.select(
            SYMBOL, "train_rows", "test_rows", "label_min", "label_max", *metrics
        )
