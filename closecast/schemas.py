"""Table and message schemas."""

from dataclasses import dataclass

SYMBOL = "stock_symbol"
BAR_KEY = (SYMBOL, "timestamp")

# Model features, ordered to match the trees' feature_index. The close price is not a feature.
FEATURES = (
    "open",
    "high",
    "low",
    "volume",
    "returns",
    "volatility",
    "bid_price",
    "ask_price",
    "rsi",
    "ma_5",
    "market_sentiment",
)

# Features derived from the close price series; the rest come directly from the source bar.
INDICATORS = ("returns", "volatility", "rsi", "ma_5")
SOURCE_FEATURES = tuple(name for name in FEATURES if name not in INDICATORS)


@dataclass(frozen=True)
class MessageSchema:
    """The fields of a JSON message, in serialization order."""

    texts: tuple[str, ...]
    numbers: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        return self.texts + self.numbers

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {'string' if name in self.texts else 'double'}"
            for name in self.fields
        )


# Wire formats shared by the producers and consumers of the bar and prediction topics.
BAR_MESSAGE = MessageSchema(
    texts=("timestamp", "stock_symbol"),
    numbers=(
        "open",
        "high",
        "low",
        "close",
        "volume",
        "returns",
        "volatility",
        "bid_price",
        "ask_price",
        "rsi",
        "ma_5",
        "market_sentiment",
    ),
)
PREDICTION_MESSAGE = MessageSchema(
    texts=("timestamp", "stock_symbol"), numbers=("predicted_price", "actual_price")
)

# A raw topic record. Archived topics may lack the key.
ENVELOPE_SCHEMA = (
    "msg_offset bigint, broker_time timestamp_ntz, key binary, value binary"
)

# A rejected message with its original payload.
REJECTED_MESSAGE_SCHEMA = (
    "msg_offset bigint, broker_time timestamp_ntz, reject_reason string, value binary"
)

# A regression tree node. Rows go left when feature <= threshold; a leaf's child IDs point to itself.
TREE_NODE_SCHEMA = (
    "node_id bigint, tree_id bigint, node_depth int, is_leaf boolean, feature_index int, threshold double, "
    "left_id bigint, right_id bigint, node_value double"
)

INPUT_SCHEMAS = {
    "bar_history": (
        "bar_id bigint, timestamp timestamp_ntz, stock_symbol string, open double, high double, low double, "
        "close double, volume bigint, bid_price double, ask_price double, market_sentiment double, "
        "loaded_at timestamp_ntz"
    ),
    "bar_messages": ENVELOPE_SCHEMA,
    "prediction_messages": ENVELOPE_SCHEMA,
    "trade_ticks": "tick_id bigint, ts timestamp_ntz, stock_symbol string, price double, size bigint",
    "quote_ticks": "quote_id bigint, ts timestamp_ntz, stock_symbol string, bid_price double, ask_price double",
    "sentiment_signals": "signal_id bigint, ts timestamp_ntz, stock_symbol string, score double",
    "log_returns": "return_id bigint, ts timestamp_ntz, stock_symbol string, log_return double",
    "forest_nodes": f"model_version bigint, {TREE_NODE_SCHEMA}",
}
