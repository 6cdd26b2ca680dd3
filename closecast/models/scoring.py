"""Forest inference: scoring, multi-step forecasts, feature contributions, version comparison and backfills."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    row_number,
)

from closecast.functions.indicators import CLOSE_WINDOW
from closecast.functions.numbers import mean_absolute_error, normalized_mae_percent
from closecast.functions.times import period_index
from closecast.models.forest import Forest
from closecast.operators.bars import HALF_SPREAD
from closecast.operators.dataset import is_complete
from closecast.operators.rows import first_row_per_new_key
from closecast.operators.series import ChunkedSeries
from closecast.schemas import BAR_KEY, PREDICTION_MESSAGE, SYMBOL
from closecast.sources.folders import Folder, materialize
from closecast.sources.stored import AppendTable

HORIZONS = 5
FORESTS_PER_PASS = 4

# Composite key that identifies a bar across the bar and prediction topics.
_BAR_KEY_COLUMNS = [SYMBOL, "timestamp", "actual_price"]


def score(bars: DataFrame, forest: Forest) -> DataFrame:
    """Score each bar on its existing features, adding ``predicted_price`` and ``model_version``.

    ``close`` is renamed to ``actual_price``. It is the current price, not the prediction target.
    """
    scored = forest.predict(bars).withColumnRenamed("close", "actual_price")
    return scored.withColumn("model_version", lit(forest.version).cast("bigint"))


class PredictionTable:
    """Append-only table with one prediction per bar and its ``origin``. Bars already in the table are skipped."""

    def __init__(self, folder: Folder):
        self._table = AppendTable(folder, f"{PREDICTION_MESSAGE.ddl}, origin string")

    def load_published(self, predictions: DataFrame) -> None:
        """Append the first valid prediction message for each new bar."""
        self._add(self._lacking(predictions), "published")

    def backfill(self, bars: DataFrame, forest: Forest) -> None:
        """Score and append valid bar messages that have no prediction, using the first message for each bar."""
        self._add(
            forest.predict(
                self._lacking(bars.withColumnRenamed("close", "actual_price"))
            ),
            "backfilled",
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _lacking(self, messages: DataFrame) -> DataFrame:
        return first_row_per_new_key(
            messages, self.read(), _BAR_KEY_COLUMNS, "msg_offset"
        )

    def _add(self, df: DataFrame, origin: str) -> None:
        self._table.append(
            df.withColumn("origin", lit(origin)), self._table.next_batch_id()
        )


def forecast_ahead(
    bars: ChunkedSeries, forest: Forest, horizons: int = HORIZONS
) -> DataFrame:
    """Forecast ``horizons`` bars ahead from each symbol's last bar of every hour, if that bar is complete.

    Forecasting is recursive: each prediction becomes the close of a synthetic next bar, which is scored in turn.
    Each origin row holds its lagged closes, so all steps run without another shuffle.
    """
    close = col("close")
    predicted = col("predicted_price")
    hour = period_index("timestamp", 3600)

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return CLOSE_WINDOW.neighbours(window) | {"_next_hour": lead(hour).over(window)}

    indicators = CLOSE_WINDOW.model_indicators()
    windowed_bars = bars.windowed(
        build_window_columns, before=CLOSE_WINDOW.lookback, after=1
    ).rows
    hour_end_bars = windowed_bars.where(~hour.eqNullSafe(col("_next_hour")))
    paths = hour_end_bars.withColumns(indicators).where(is_complete())
    synthetic_bar = dict(
        zip(CLOSE_WINDOW.recent, [predicted, *map(col, CLOSE_WINDOW.recent)])
    ) | {
        "open": close,
        "high": greatest(close, predicted),
        "low": least(close, predicted),
        "close": predicted,
        "bid_price": predicted * (1 - HALF_SPREAD),
        "ask_price": predicted * (1 + HALF_SPREAD),
    }
    forecast_cols = [f"_forecast_{step}" for step in range(horizons)]
    for name in forecast_cols:
        paths = (
            forest.predict(paths)
            .withColumns(synthetic_bar | {name: predicted})
            .withColumns(indicators)
        )
    forecasts = paths.select(
        *BAR_KEY, posexplode(array(*forecast_cols)).alias("step", "predicted_price")
    )
    return forecasts.selectExpr(
        SYMBOL,
        "timestamp AS origin_timestamp",
        "step + 1 AS horizon",
        "predicted_price",
    )


def compute_feature_contributions(bars: DataFrame, forest: Forest) -> DataFrame:
    """Compute the mean signed and absolute contribution to predictions per symbol and feature."""
    return (
        forest.contributions(bars)
        .select(SYMBOL, posexplode("contributions").alias("feature", "contribution"))
        .groupBy(SYMBOL, "feature")
        .agg(
            count("*").alias("messages"),
            avg("contribution").alias("mean_contribution"),
            avg(F.abs("contribution")).alias("mean_abs_contribution"),
        )
        .withColumn("feature", lit(list(forest.features))[col("feature")])
    )


def compute_interval_coverage(test_df: DataFrame, forest: Forest) -> DataFrame:
    """Compute prediction interval coverage, mean width and counts of labels below and above it, per symbol."""
    label = col("label")
    low = col("band_low")
    high = col("band_high")
    return (
        forest.predict_with_spread(test_df)
        .groupBy(SYMBOL)
        .agg(
            count("*").alias("test_rows"),
            count_if(label < low).alias("below_band"),
            count_if(label > high).alias("above_band"),
            avg(label.between(low, high).cast("int")).alias("coverage"),
            avg(high - low).alias("mean_band_width"),
        )
    )


def compare_versions(test_df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Compute error metrics per model version and symbol, and flag the lowest MAE. Ties go to the newer version.

    Each pass over the data scores up to ``FORESTS_PER_PASS`` versions, which limits how much is broadcast at once.
    """
    batch_metrics = []
    for start in range(0, len(forests), FORESTS_PER_PASS):
        batch = forests[start : start + FORESTS_PER_PASS]
        batch_metrics.append(materialize(_compute_errors_by_version(test_df, batch)))
        for forest in batch:
            forest.unload()
    rank_window = Window.partitionBy(SYMBOL).orderBy("mae", desc("model_version"))
    return reduce(DataFrame.union, batch_metrics).withColumn(
        "is_best", row_number().over(rank_window) == 1
    )


def _compute_errors_by_version(
    test_df: DataFrame, forests: Sequence[Forest]
) -> DataFrame:
    for index, forest in enumerate(forests):
        test_df = forest.predict(test_df, f"_price_{index}")
    predictions = [
        expr(
            f"struct({forest.version}L AS model_version, _price_{index} AS predicted_price)"
        )
        for index, forest in enumerate(forests)
    ]
    return (
        test_df.select(SYMBOL, "close", "label", inline(array(*predictions)))
        .groupBy("model_version", SYMBOL)
        .agg(
            count("*").alias("test_rows"),
            mean_absolute_error("predicted_price", "label").alias("mae"),
            normalized_mae_percent("predicted_price", "label").alias("mae_pct"),
            mean_absolute_error("close", "label").alias("naive_mae"),
        )
    )
