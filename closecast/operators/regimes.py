"""Cluster bars into market regimes using k-means on momentum and relative volatility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, least, lit

from closecast.functions.indicators import CLOSE_WINDOW, RSI_PERIOD
from closecast.operators.series import ChunkedSeries
from closecast.sources.folders import staged
from closecast.sources.tables import create_report_df

# One centroid per combination of low/high momentum and volatility. Fixed initialization keeps regime IDs comparable.
INITIAL_CENTROIDS = ((0.25, 0.1), (0.75, 0.1), (0.25, 0.5), (0.75, 0.5))
ITERATIONS = 10

Centroids = Sequence[tuple[float, float]]


def cluster_regimes(
    bars: ChunkedSeries,
    centroids: Centroids = INITIAL_CENTROIDS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run k-means and return each regime's centroid, bar count and naive (no-change) forecast MAE.

    Each bar after warm-up has the feature vector (RSI / 100, volatility as a percentage of the close capped at 1).
    """
    close = col("close")
    eligible_bars = bars.with_neighbours().rows.where(
        CLOSE_WINDOW.has_rows(RSI_PERIOD) & (close > 0)
    )
    points = eligible_bars.select(
        (CLOSE_WINDOW.rsi() / 100).alias("x"),
        least(lit(1.0), 100 * CLOSE_WINDOW.volatility() / close).alias("y"),
        F.abs(CLOSE_WINDOW.label() - close).alias("miss"),
    )
    with staged(points) as staged_points:
        for _ in range(iterations):
            stats = _compute_cluster_stats(staged_points, centroids)
            centroids = [
                (stats[i].x, stats[i].y) if i in stats else centroid
                for i, centroid in enumerate(centroids, 1)
            ]
        stats = _compute_cluster_stats(staged_points, centroids)
    rows = [
        (
            regime_id,
            *centroid,
            *(
                (stats[regime_id].bars, stats[regime_id].miss)
                if regime_id in stats
                else (0, None)
            ),
        )
        for regime_id, centroid in enumerate(centroids, 1)
    ]
    schema = (
        "regime int, centre_x double, centre_y double, bars bigint, naive_mae double"
    )
    return create_report_df(points.sparkSession, rows, schema)


def _compute_cluster_stats(points: DataFrame, centroids: Centroids) -> dict[int, Row]:
    """Assign points to the nearest centroid and return the count and means of each non-empty cluster.

    Ties go to the lowest regime ID.
    """
    squared_distances = ", ".join(
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)"
        for x, y in centroids
    )
    regime_id = expr(
        f"array_position(array({squared_distances}), array_min(array({squared_distances})))"
    ).alias("regime")
    means = [avg(name).alias(name) for name in ("x", "y", "miss")]
    return {
        row.regime: row
        for row in points.groupBy(regime_id)
        .agg(count("*").alias("bars"), *means)
        .collect()
    }
