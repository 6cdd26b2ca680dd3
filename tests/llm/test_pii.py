"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import random
import re
import time
from hashlib import sha256

import pyarrow.parquet as pq

from closecast.llm import queries
from closecast.llm.batches import SLICE_SIZE
from closecast.llm.pii import (
    PII_TYPES,
    find_mentions,
    redact,
    rule_spans,
    with_pii_spans,
)
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents
from tests.made_up import table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    def is_valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return (
            max(map(int, value.split("."))) <= 255
            if kind == "ip"
            else kind == "email" or 10 <= len(digits) <= 15
        )

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_rule_spans_match_reference_patterns():
    rng = random.Random(1)
    parts = [
        *"a@.+-_% ()é٣",
        "b.c",
        "x@y.z",
        "1.2.",
        "255",
        "256",
        "007",
        "4111 1111",
        "11111111",
        "+1 555",
        "0123",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(30_000)]
    assert list(map(rule_spans, texts)) == list(map(plain_spans, texts))
    assert {span[0] for text in texts for span in plain_spans(text)} == set(PII_TYPES)


def test_long_repetitive_text_is_scanned_in_linear_time(spark):
    texts = [
        unit * 200_000 + " @" for unit in ("a", "1", "a.", "1 ", "+1", "(", "a@", "(a")
    ]
    start_time = time.monotonic()
    assert (
        find_mentions(make_documents(spark, texts)).where("kind IS NOT NULL").count()
        == 0
    )
    assert time.monotonic() - start_time < 120


def test_finds_all_mentions_in_multi_slice_batch(spark):
    texts = [
        f"{'word ' * (SLICE_SIZE // 20)}{number % 2 * f'user{number}@example.com'}"
        for number in range(14)
    ]
    actual = find_mentions(make_documents(spark, texts).coalesce(1)).select(
        "kind", "start", "end"
    )
    assert_same_rows(actual, [span for text in texts for span in plain_spans(text)])


def test_bootstrapping_learns_new_patterns_and_instances(spark):
    phone_texts = [f"please call me on +1 555 010 {number:04}" for number in range(150)]
    shared_value_texts = [
        f"call me on 555-{number:04}\nmy desk line 555-{number:04}"
        for number in range(25)
    ]
    ambiguous_texts = [
        f"see the {value}"
        for n in range(20)
        for value in (f"10.0.0.{n}", f"user{n}@example.com")
    ]
    customer_texts = [f"customer number KD-{number:05}" for number in range(12)]
    cases = {
        "😀 or call me on (030) 555 0199.": "😀 or call me on [PHONE].",
        "my desk line 777-1234 is new": "my desk line [PHONE] is new",
        "customer number ZZ-99999": "customer number [CUSTOMER]",
        "see the 2024-01-31 report, version 2.0": "see the 2024-01-31 report, version 2.0",
        "call me on Monday": "call me on Monday",
        "to 1.2.3.4@example.com, now": "to [EMAIL], now",
    }
    docs = make_documents(
        spark,
        [*cases, *phone_texts, *shared_value_texts, *ambiguous_texts, *customer_texts],
    )
    seeds = table(
        spark,
        [(f"KD-{number:05}", "customer") for number in range(12)],
        "value string, kind string",
    )
    actual = redact(with_pii_spans(docs, seeds)).orderBy("doc_id").collect()
    assert [row.text for row in actual[: len(cases)]] == list(cases.values())
    assert [[span.learned for span in row.spans] for row in actual[:6]] == [
        [True]
    ] * 3 + [[], [], [False, False]]


def test_redaction_leaves_edge_case_rows_unchanged(odd_docs):
    redacted = redact(with_pii_spans(odd_docs))
    assert redacted.columns == odd_docs.columns
    assert_same_rows(
        redacted.select(*odd_docs.columns[:5], "spans"),
        [(*row, []) for row in EDGE_CASE_ROWS],
    )


def test_personal_data_query_matches_reference_patterns(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in as_tuples(pq.read_table(f"{sample_dir}/documents.parquet")):
        spans = sorted(plain_spans(text), key=lambda span: span[1])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_same_rows(queries.personal_data(spark, sample_dir), expected)
