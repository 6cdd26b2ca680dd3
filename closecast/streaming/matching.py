"""Real-time forecast error, computed by joining the prediction stream with the bar stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from closecast.functions.times import period_start
from closecast.operators.forecasts import target_minute
from closecast.operators.joins import salted_lookup_join
from closecast.operators.messages import get_timestamped_messages
from closecast.schemas import BAR_MESSAGE, PREDICTION_MESSAGE, SYMBOL
from closecast.session import run_concurrently
from closecast.sources.folders import Folder, cached
from closecast.sources.stored import AppendTable, LookupTable, by_hour
from closecast.streaming.job import DeduplicatedTable, StreamJob

MATCH_SCHEMA = (
    "prediction_offset bigint, bar_offset bigint, stock_symbol string, bar_time timestamp_ntz, "
    "predicted_price double, next_close double, abs_error double"
)

# Both message types hold a price for one symbol and minute: the actual close for bars, the predicted close for predictions.
_PRICE_SCHEMA = "stock_symbol string, minute timestamp_ntz, msg_offset bigint, bar_time timestamp_ntz, price double"
_MINUTE_KEY = ["minute", SYMBOL]


class ForecastMatcher(StreamJob):
    """Joins each timestamped prediction to its symbol's first bar of the next minute, regardless of which arrives first.

    Each minute's first bar is inserted only once, so a pending prediction matches only once and never needs deleting.
    """

    needs_bar_order = True

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.matches = AppendTable(folder / "matches", MATCH_SCHEMA)
        self._first_bars = DeduplicatedTable(
            folder / "first_bars",
            _PRICE_SCHEMA,
            _MINUTE_KEY,
            "msg_offset",
            by_hour("minute"),
        )
        self._waiting = LookupTable(
            folder / "waiting", _PRICE_SCHEMA, by_hour("minute")
        )
        self._state = [self._first_bars.table, self._waiting]

    def prepare(self, predictions: DataFrame, bars: DataFrame) -> DataFrame:
        predicted_df = get_timestamped_messages(
            predictions, PREDICTION_MESSAGE
        ).withColumns(
            {
                "minute": target_minute(),
                "price": col("predicted_price"),
                "is_bar": lit(False),
            }
        )
        actual_df = get_timestamped_messages(bars, BAR_MESSAGE).withColumns(
            {
                "minute": period_start("bar_time"),
                "price": col("close"),
                "is_bar": lit(True),
            }
        )
        columns = [*_MINUTE_KEY, "msg_offset", "bar_time", "price", "is_bar"]
        return predicted_df.select(columns).union(actual_df.select(columns))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = batch_df.where("NOT is_bar").drop("is_bar")
        new_bars = self._first_bars.add(
            batch_df.where("is_bar").drop("is_bar"), batch_id
        )
        existing_bars = self._first_bars.table.read_near(
            predictions, batch_id, within_range_of="minute"
        )
        pending_df = self._waiting.read_near(
            new_bars, batch_id, within_range_of="minute"
        )
        predicted_df = predictions.withColumn("is_new", lit(True)).unionByName(
            pending_df.withColumn("is_new", lit(False))
        )
        actual_df = _as_outcomes(new_bars, is_new=True).union(
            _as_outcomes(existing_bars, is_new=False)
        )
        with cached(
            salted_lookup_join(
                predicted_df, actual_df, _MINUTE_KEY, spread_by=["msg_offset"]
            )
        ) as joined_df:
            unmatched_df = joined_df.where("is_new AND bar_offset IS NULL")
            writes = [
                lambda: self.matches.append(_new_matches(joined_df), batch_id),
                lambda: self._waiting.add(unmatched_df, batch_id, beside=unmatched_df),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def read(self) -> DataFrame:
        return self.matches.read().drop("batch_id")


def _as_outcomes(first_bars: DataFrame, is_new: bool) -> DataFrame:
    return first_bars.selectExpr(
        *_MINUTE_KEY,
        "msg_offset AS bar_offset",
        "price AS next_close",
        f"{is_new} AS is_new_bar",
    )


def _new_matches(joined_df: DataFrame) -> DataFrame:
    matched_df = joined_df.where("bar_offset IS NOT NULL AND (is_new OR is_new_bar)")
    renamed_df = matched_df.withColumnsRenamed(
        {"msg_offset": "prediction_offset", "price": "predicted_price"}
    )
    return renamed_df.withColumn("abs_error", expr("abs(predicted_price - next_close)"))
