"""Rule-based PII detection, with pattern bootstrapping to find identifiers that the rules miss.

Rule matches are the seeds. Seeds and other identifier-like strings are instances in a bipartite graph that links them
to their context patterns. The graph is scored iteratively: a pattern by the fraction of its distinct instances that
have the same PII type, an instance by its best pattern. For example, ``call me on _``, learned from international phone
numbers, finds local ones, whereas ``the _`` is not specific to any type and finds nothing.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from closecast.llm.batches import as_list, sanitize_utf8, with_arrow_columns
from closecast.llm.columns import (
    content_hash,
    aggregate_for_skew_join,
    temp_column_names,
)
from closecast.sources.folders import materialize

PII_TYPES = "email", "ip", "card", "phone"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, learned: boolean>>"

# Regexes for each PII type. Possessive quantifiers and lookbehinds keep the search linear without changing the matches.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_EMAIL_AT_WORD_START = re.compile(rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Match a word containing a digit, @ or _, including its internal punctuation and any trailing digit groups.
_IDENTIFIER_MARK = "[0-9@_]"
_IDENTIFIER = re.compile(
    rf"(?<![\w.+/@-])(?=[\w.+/(-]{{0,64}}?{_IDENTIFIER_MARK})[+(@]?\w++(?:[.+/@-]\w++|(?<=[0-9])\)? ?[0-9]\w*+)*+"
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 48
_MENTIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern bootstrapping.

    A pattern's confidence is ``support / (known + unknown_weight * unknown + doubt)`` over distinct instances, where
    ``support`` is the total confidence of the instances of its top PII type and ``doubt`` is a smoothing term. Scoring
    stops after ``passes`` iterations, or as soon as one finds no new instances. Strings shorter than ``min_chars`` are
    not considered candidate identifiers.
    """

    passes: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.5
    doubt: float = 2.0
    min_chars: int = 6


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield leftmost non-overlapping email matches. Each starts at the end of the previous match or at a word start."""
    position = 0
    while match := _EMAIL.match(text, position) or _EMAIL_AT_WORD_START.search(
        text, position
    ):
        yield match
        position = match.end()


def _is_ip(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= sum(map(str.isdigit, value)) <= 15


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each PII type's leftmost non-overlapping matches that pass validation."""
    spans = (
        [("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line context patterns: one word before, two before, two after, and one on each side."""
    before = _CONTEXT_WORD.findall(
        text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2].lower()
    )
    after = _CONTEXT_WORD.findall(
        text[end : end + _CONTEXT_CHARS].partition("\n")[0].lower()
    )
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (0, 2), (1, 1))
        if n_before <= len(before) and n_after <= len(after)
    ]


def _extract_mentions(text: str, min_chars: int) -> list[tuple]:
    spans = rule_spans(text)
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    candidates = (match.span() for match in _IDENTIFIER.finditer(text))
    spans += [
        (None, start, end)
        for start, end in candidates
        if end - start >= min_chars and 1 not in covered[start:end]
    ]
    return [
        (kind, start, end, text[start:end], extract_context_patterns(text, start, end))
        for kind, start, end in spans
    ]


def _hash_identifier(value: Column | str) -> Column:
    """Hash the lowercased identifier so that raw values are not shuffled or written to scratch storage."""
    return content_hash(lower(value)).alias("instance")


def find_mentions(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return ``text_key, kind, start, end, instance, patterns`` for rule matches and candidate identifiers.

    Candidates have a null ``kind``.
    """

    def extract_batch(texts: pa.Array) -> list[pa.Array]:
        flagged = zip(
            as_list(texts), as_list(pc.match_substring_regex(texts, _IDENTIFIER_MARK))
        )
        return [
            pa.array(
                [
                    _extract_mentions(text, settings.min_chars) if has_mark else []
                    for text, has_mark in flagged
                ],
                _MENTIONS_ARROW_TYPE,
            )
        ]

    ddl = "mentions array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>"
    texts = docs.select(content_hash("text").alias("text_key"), "text")
    mentions = with_arrow_columns(
        texts, sanitize_utf8(), ddl, lambda: extract_batch
    ).select("text_key", inline("mentions"))
    return mentions.select(
        "text_key", "kind", "start", "end", _hash_identifier("value"), "patterns"
    ).distinct()


def score_patterns(
    graph: DataFrame,
    labeled: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Score a ``pattern, instance`` graph and return ``pattern, confidence, kind`` at or above ``min_confidence``."""
    votes = graph.join(labeled, "instance", "left").groupBy("pattern", "kind")
    votes = votes.agg(
        F.sum("confidence").alias("support"), F.count("*").alias("instances")
    )
    weighted_count = col("instances") * when(
        isnull("kind"), settings.unknown_weight
    ).otherwise(1.0)
    best = F.max(struct("support", "kind"))
    confidence = best["support"] / (F.sum(weighted_count) + settings.doubt)
    scored = aggregate_for_skew_join(
        votes,
        ["pattern"],
        F.round(confidence, 9).alias("confidence"),
        best["kind"].alias("kind"),
    )
    return scored.where(col("confidence") >= settings.min_confidence)


def bootstrap_identifiers(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return ``instance, confidence, kind`` for seeds and learned identifiers. Each iteration is materialized."""

    def select_best_labels(candidates: DataFrame) -> DataFrame:
        best = F.max(struct("confidence", "kind")).alias("best")
        return materialize(
            candidates.groupBy("instance").agg(best).select("instance", "best.*")
        )

    seed_labels = mentions.select("instance", "kind")
    if seeds is not None:
        seed_labels = seed_labels.union(seeds.select(_hash_identifier("value"), "kind"))
    labeled = select_best_labels(
        seed_labels.where("kind IS NOT NULL").withColumn("confidence", lit(1.0))
    )
    graph = materialize(
        mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    )
    count = labeled.count()
    for _ in range(settings.passes):
        inferred = graph.join(score_patterns(graph, labeled, settings), "pattern").drop(
            "pattern"
        )
        labeled = select_best_labels(labeled.unionByName(inferred))
        count, previous_count = labeled.count(), count
        if count == previous_count:
            break
    return labeled


def with_pii_spans(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add ``spans``: the PII type, start and exclusive end in code points, and whether the span was ``learned``.

    ``seeds`` can supply additional known identifiers as ``value, kind``, including custom types. Spans are sorted by
    start, then in ``PII_TYPES`` order. Rule matches are always retained and may overlap across types; learned spans
    never overlap another span. Null or empty texts have no spans. Identical texts get identical spans, and duplicates
    do not affect confidence scores.
    """
    mentions = materialize(find_mentions(docs, settings))
    labels = bootstrap_identifiers(mentions, seeds, settings).select("instance", "kind")
    spans = mentions.withColumn("learned", isnull("kind")).drop("patterns")
    spans = spans.where("NOT learned").unionByName(
        spans.where("learned").drop("kind").join(labels, "instance")
    )
    rank = array_position(lit(list(PII_TYPES)), col("kind"))
    sortable_span = struct(
        "start",
        rank.alias("rank"),
        struct("kind", "start", "end", "learned").alias("span"),
    )
    key_col, spans_col = temp_column_names(docs, "key", "found")
    spans_by_text = aggregate_for_skew_join(
        spans,
        ["text_key"],
        sort_array(collect_list(sortable_span))["span"].alias("spans"),
    ).toDF(key_col, spans_col)
    joined = docs.withColumn(key_col, content_hash("text")).join(
        spans_by_text, key_col, "left"
    )
    return joined.withColumn(
        "spans", coalesce(spans_col, array().cast(SPANS_SCHEMA))
    ).drop(key_col, spans_col)


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += text[position : span["start"]], f"[{span['kind'].upper()}]"
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])


def redact(docs: DataFrame) -> DataFrame:
    """Replace ``spans`` in ``text`` with tags such as ``[EMAIL]``. Overlapping spans are merged under the first tag.

    Texts without spans, including nulls, are unchanged and never leave the JVM.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(as_list(texts), spans.to_pylist())
        return pa.array(
            [text and _redact_text(text, text_spans) for text, text_spans in pairs],
            pa.string(),
        )

    return docs.withColumn(
        "text",
        coalesce(redact_udf(when(size("spans") > 0, sanitize_utf8()), "spans"), "text"),
    )
