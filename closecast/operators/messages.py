"""Decode, validate and encode JSON messages. Decoding and encoding support both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    map_keys,
    posexplode,
    size,
    struct,
    to_date,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from closecast.functions import json_text
from closecast.functions.numbers import all_finite
from closecast.functions.times import from_wire_time, to_wire_time
from closecast.operators.dataset import is_complete
from closecast.operators.history import conform_to_bar_schema
from closecast.operators.rows import min_row_per_key, with_columns_computed_once
from closecast.schemas import BAR_MESSAGE, SYMBOL, MessageSchema

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
NON_FINITE = "non_finite"

# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a standard error below 1 percent.
_SKETCH_PRECISION = 14


def decode(messages: DataFrame, schema: MessageSchema) -> DataFrame:
    """Parse the schema's fields from the ``value`` bytes and add a ``reject_reason``, which is null for valid messages.

    The reason is the first of these that applies:

    - ``malformed``: the payload is not a single UTF-8 JSON object, which leaves every field null; or a numeric field
      has a non-numeric value, such as ``"1.5"``, which leaves only that field null.
    - ``missing_field``: the payload is null or blank, or a field is absent or null. Field names must match exactly.
    - ``non_finite``: ``NaN``, ``Infinity`` or ``-Infinity``, quoted or unquoted, or a number that overflows a double.

    Extra fields are ignored, and a non-string value in a string field is returned as JSON text.
    """
    reject_reason = (
        when(col("_is_malformed"), MALFORMED)
        .when(
            expr(" OR ".join(f"_parsed.`{name}` IS NULL" for name in schema.fields)),
            MISSING_FIELD,
        )
        .when(~all_finite(f"_parsed.{name}" for name in schema.numbers), NON_FINITE)
    )
    fields = {name: expr(f"_parsed.`{name}`") for name in schema.fields}
    parse_expr = json_text.parse_json_object("value", schema.ddl, schema.numbers)
    parsed_df = messages.select("*", parse_expr.alias("_parsed", "_is_malformed"))
    # If the reason were inlined into a filter, the optimizer would infer one constraint per subset of the fields.
    return (
        with_columns_computed_once(parsed_df, {"reject_reason": reject_reason})
        .withColumns(fields)
        .drop("_parsed", "_is_malformed")
    )


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that passed validation, dropping the raw key and payload."""
    return decoded_df.where(col("reject_reason").isNull()).drop(
        "key", "value", "reject_reason"
    )


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their reject reason and raw payload."""
    rejected_df = decoded_df.where(col("reject_reason").isNotNull())
    return rejected_df.select("msg_offset", "broker_time", "reject_reason", "value")


def clear_accepted_payloads(decoded_df: DataFrame) -> DataFrame:
    """Drop the key and null out the payload of accepted messages. Rejected payloads are kept for debugging."""
    return decoded_df.drop("key").withColumn(
        "value", when(col("reject_reason").isNotNull(), col("value"))
    )


def decode_valid_messages(messages: DataFrame, schema: MessageSchema) -> DataFrame:
    """Decode messages into typed rows, keeping only those that pass schema validation."""
    return filter_accepted(decode(messages, schema))


def with_bar_time(decoded_df: DataFrame) -> DataFrame:
    """Parse ``timestamp`` into ``bar_time``, which is null unless the value is a valid time in the wire format."""
    return with_columns_computed_once(
        decoded_df, {"bar_time": from_wire_time("timestamp")}
    )


def decode_with_bar_time(messages: DataFrame, schema: MessageSchema) -> DataFrame:
    """Apply :func:`decode` and add ``bar_time``. An otherwise valid message without one is rejected as ``untimed``."""
    decoded_df = with_bar_time(decode(messages, schema))
    return decoded_df.withColumn(
        "reject_reason", coalesce("reject_reason", when(isnull("bar_time"), "untimed"))
    )


def get_timestamped_messages(messages: DataFrame, schema: MessageSchema) -> DataFrame:
    """Return the valid messages with a non-null ``bar_time``."""
    return with_bar_time(decode_valid_messages(messages, schema)).where(
        col("bar_time").isNotNull()
    )


def deduplicate_by_bar_time(messages: DataFrame) -> DataFrame:
    """Keep the lowest-offset message per symbol and ``bar_time``, dropping resends and conflicting duplicates."""
    return min_row_per_key(
        messages.drop("timestamp"), [SYMBOL, "bar_time"], "msg_offset"
    )


def encode(df: DataFrame, schema: MessageSchema, key: str | None = None) -> DataFrame:
    """Replace the schema's fields with a binary ``key`` and a UTF-8 JSON ``value``. Doubles serialize losslessly."""
    message_cols = {
        "key": (col(key) if key else lit(None)).cast("binary"),
        "value": to_json(struct(*schema.fields)).cast("binary"),
    }
    return df.withColumns(message_cols).drop(*schema.fields)


def bar_messages(bars: DataFrame) -> DataFrame:
    """Encode the complete bars as messages for the scorer, keyed by symbol."""
    complete_bars = conform_to_bar_schema(bars).where(is_complete())
    return encode(
        complete_bars.withColumn("timestamp", to_wire_time("timestamp")),
        BAR_MESSAGE,
        key=SYMBOL,
    )


def profile_fields(messages: DataFrame, schema: MessageSchema) -> DataFrame:
    """Count JSON object messages by top-level field name and JSON type, flagging the pairs that match the schema.

    If an object has duplicate keys, only the last value is counted.
    """
    payload = json_text.decode_utf8("value")
    field_names = map_keys("members")
    position = col("place")
    json_objects = (
        with_columns_computed_once(
            messages, {"members": json_text.parse_tagged_members(payload)}
        )
        .where(col("members").isNotNull() & json_text.is_strict_json(payload))
        .select(
            "msg_offset",
            "members",
            (size(array_distinct(field_names)) < size(field_names)).alias(
                "has_repeats"
            ),
        )
    )
    is_overridden = col("has_repeats") & array_contains(
        F.slice(field_names, position + 2, size(field_names)), col("name")
    )
    field_counts = (
        json_objects.select("*", posexplode("members").alias("place", "name", "member"))
        .where(~is_overridden)
        .groupBy("name", json_text.json_type(col("member")).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    field_name = json_text.strip_tag(col("name"))
    expected_type = when(field_name.isin(*schema.texts), "string").when(
        field_name.isin(*schema.numbers), "number"
    )
    is_expected = expected_type.eqNullSafe(col("json_type")).alias("expected")
    return field_counts.select(
        field_name.alias("field_name"),
        "json_type",
        "messages",
        "first_offset",
        "last_offset",
        is_expected,
    )


def approximate_cardinality(bars: DataFrame) -> DataFrame:
    """Count valid bar messages and estimate their distinct symbols and bars, per arrival day and overall.

    The overall row merges the daily HyperLogLog sketches, so the topic is read only once.
    """
    # Hash the inputs because the sketches would otherwise ignore an empty-string symbol.
    daily_sketches = bars.groupBy(to_date("broker_time").alias("arrival_day")).agg(
        count("*").alias("messages"),
        hll_sketch_agg(xxhash64(SYMBOL), _SKETCH_PRECISION).alias("symbols"),
        hll_sketch_agg(xxhash64(SYMBOL, "timestamp"), _SKETCH_PRECISION).alias("bars"),
    )
    overall_sketches = daily_sketches.agg(
        lit(None).cast("date").alias("arrival_day"),
        zeroifnull(F.sum("messages")).alias("messages"),
        hll_union_agg("symbols").alias("symbols"),
        hll_union_agg("bars").alias("bars"),
    )
    sketches = daily_sketches.select(lit("day").alias("scope"), "*").union(
        overall_sketches.select(lit("all"), "*")
    )
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in ("symbols", "bars")}
    )
