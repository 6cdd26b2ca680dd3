import json
import math
from datetime import datetime

import pytest

from closecast.functions.numbers import format_price
from closecast.operators.history import normalize_history
from closecast.operators.messages import (
    bar_messages,
    decode,
    profile_fields,
    with_bar_time,
)
from closecast.schemas import BAR_MESSAGE
from closecast.sources.tables import read_table
from tests.comparing import as_tuples, assert_same_rows
from tests.made_up import EDGE_CASE_SYMBOLS, DST_GAP_TIME, bar_json, messages, table

VALID_MESSAGE = bar_json()
NONSTANDARD_INFINITIES = "+INF", "-INF", "+Infinity"


def with_close(raw_json: str) -> bytes:
    return VALID_MESSAGE.replace(b'"close": 100.0', f'"close": {raw_json}'.encode())


# Synthetic messages, most deliberately corrupted: (payload, expected reject reason, expected decoded close).
CASES = {
    "plain": (VALID_MESSAGE, None, 100),
    "white space": (
        b" \n" + VALID_MESSAGE.replace(b", ", b",\n\t") + b"\r\n",
        None,
        100,
    ),
    "whole number": (bar_json(close=7), None, 7),
    "nested extra": (bar_json(relay={"close": -1, "hops": [{}]}), None, 100),
    "brace in text": (bar_json(symbol="}{"), None, 100),
    "number in text": (bar_json(stock_symbol=12), None, 100),
    "null value": (None, "missing_field", None),
    "empty": (b"", "missing_field", None),
    "blank": (b" \n", "missing_field", None),
    "empty object": (b"{}", "missing_field", None),
    "null field": (bar_json(rsi=None), "missing_field", 100),
    "miscased": (VALID_MESSAGE.replace(b'"close"', b'"Close"'), "missing_field", None),
    "null before NaN": (bar_json(rsi=None, open=math.nan), "missing_field", 100),
    "bare NaN": (bar_json(rsi=math.nan), "non_finite", 100),
    "quoted infinity": (bar_json(rsi="-Infinity"), "non_finite", 100),
    "overflow": (
        VALID_MESSAGE.replace(b'"close": 100.0', b'"close": 1e999'),
        "non_finite",
        math.inf,
    ),
    "infinity as a symbol": (bar_json(symbol="+INF", note="-INF"), None, 100),
    "escaped foreign infinity": (
        VALID_MESSAGE.replace(b'"close": 100.0', rb'"close": "+\u0049NF"'),
        "malformed",
        None,
    ),
    "foreign beside real infinity": (
        bar_json(close=math.inf, open="+INF"),
        "malformed",
        math.inf,
    ),
    **{
        f"quoted {token}": (with_close(f'"{token}"'), "malformed", None)
        for token in NONSTANDARD_INFINITIES
    },
    **{
        f"quoted {token} elsewhere": (bar_json(rsi=token), "malformed", 100)
        for token in NONSTANDARD_INFINITIES
    },
    **{
        f"bare {token}": (with_close(token), "malformed", None)
        for token in NONSTANDARD_INFINITIES
    },
    **{
        f"bare {token} as extra": (with_close(f'1, "x": [{token}]'), "malformed", None)
        for token in NONSTANDARD_INFINITIES
    },
    "quoted number": (bar_json(open="1.5"), "malformed", 100),
    "empty text for number": (bar_json(open=""), "malformed", 100),
    "boolean for number": (bar_json(open=True, rsi=None), "malformed", 100),
    "object for number": (bar_json(open={"close": 1}), "malformed", 100),
    "array": (b"[" + VALID_MESSAGE + b"]", "malformed", None),
    "JSON null": (b"null", "malformed", None),
    "cut off": (VALID_MESSAGE[:-1], "malformed", None),
    "trailing text": (VALID_MESSAGE + b" x", "malformed", None),
    "trailing brace": (VALID_MESSAGE + b"}", "malformed", None),
    "two objects": (VALID_MESSAGE + VALID_MESSAGE, "malformed", None),
    "single quotes": (VALID_MESSAGE.replace(b'"', b"'"), "malformed", None),
    "broken escape": (VALID_MESSAGE.replace(b'AAA"', b"A\\q"), "malformed", None),
    "not UTF-8": (VALID_MESSAGE.replace(b"AAA", b"A\xffA"), "malformed", None),
}


@pytest.fixture(scope="module")
def decoded(spark):
    df = decode(
        messages(spark, [payload for payload, *_ in CASES.values()]), BAR_MESSAGE
    ).orderBy("msg_offset")
    return dict(zip(CASES, df.collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_decode_sets_reject_reason_and_keeps_parsed_fields(decoded, case):
    assert (decoded[case].reject_reason, decoded[case].close) == CASES[case][1:]


def test_non_string_value_in_string_field_decodes_as_json_text(decoded):
    assert decoded["number in text"].stock_symbol == "12"


def test_parses_only_valid_wire_format_timestamps(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        str(DST_GAP_TIME): DST_GAP_TIME,
    }
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2025-01-01T00:00:00",
        "2025-1-01 00:00:00",
        "2025-01-01 00:00:00\n",
        "2025-01-01 00:00:00.5",
        "1735689600",
    ]
    timestamps_df = table(
        spark, [(text,) for text in [*valid, *invalid]], "timestamp string"
    )
    assert dict(as_tuples(with_bar_time(timestamps_df))) == valid | dict.fromkeys(
        invalid
    )


def test_encoding_round_trip_is_lossless(spark):
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -1e-7,
        2.0**53 + 2,
        1 / 3,
        0.0,
        2e23,
        -7.0,
        1e7,
        123.456,
        9.0,
    ]
    schema = BAR_MESSAGE.ddl.replace("timestamp string", "timestamp timestamp_ntz")
    encoded_df = bar_messages(
        table(
            spark,
            [(DST_GAP_TIME, symbol, *numbers) for symbol in EDGE_CASE_SYMBOLS],
            schema,
        )
    )
    expected = {
        symbol: dict(zip(BAR_MESSAGE.fields, [str(DST_GAP_TIME), symbol, *numbers]))
        for symbol in EDGE_CASE_SYMBOLS
    }
    assert {
        key.decode(): json.loads(value) for key, value in as_tuples(encoded_df)
    } == expected
    assert_same_rows(
        decode(encoded_df, BAR_MESSAGE).select(*BAR_MESSAGE.fields),
        map(dict.values, expected.values()),
        0,
    )


def test_profile_counts_last_value_per_top_level_key_in_valid_objects(spark):
    duplicate_key_payload = rb'{"close": 1, "close": "1", "a\":\"": {"x": 1, "x": 2}}'
    payloads = [
        duplicate_key_payload,
        b'{"close": NaN, "": "true"}',
        b'{"b": 1} {',
        b"[]",
    ]
    assert_same_rows(
        profile_fields(messages(spark, payloads), BAR_MESSAGE),
        [
            ("close", "string", 1, 0, 0, False),
            ('a":"', "object", 1, 0, 0, False),
            ("close", "number", 1, 1, 1, True),
            ("", "string", 1, 1, 1, False),
        ],
    )


def test_profile_treats_nonstandard_infinity_as_string_or_invalid_json(spark):
    payloads = [
        f'{{"close": {quote}{token}{quote}}}'.encode()
        for quote in ('"', "")
        for token in NONSTANDARD_INFINITIES
    ]
    assert_same_rows(
        profile_fields(messages(spark, payloads), BAR_MESSAGE),
        [("close", "string", 3, 0, 2, False)],
    )


def test_format_price_rounds_exact_binary_value(spark):
    expected = {
        0.125: "0.12",
        0.375: "0.38",
        2.675: "2.67",
        0.005: "0.01",
        -1234.5: "-1234.50",
        1e23: f"{int(1e23)}.00",
    }
    prices_df = table(spark, [(price,) for price in expected], "price double")
    assert dict(as_tuples(prices_df.select("price", format_price("price")))) == expected


def test_normalize_history_is_idempotent(spark, awkward_dir):
    normalized_df = normalize_history(read_table(spark, awkward_dir, "bar_history"))
    assert_same_rows(normalize_history(normalized_df), normalized_df)
