"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

The lexicon is mined from labelled texts with Spark. Every word of a text is matched against it using Levenshtein
automata. Each hit has a probability of making the text toxic, which is lowered if the context shows quoted or reported
speech, and raised if it addresses the reader. The score is the probability that at least one hit makes the text toxic
(noisy-OR).
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits, punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    log,
    pmod,
    xxhash64,
)

from closecast.llm.batches import (
    BatchCache,
    as_list,
    split_segments,
    iter_slices,
    sanitize_utf8,
    with_arrow_columns,
)
from closecast.llm.lexicon import MAX_TERM_LENGTH, STEM_WILDCARD, Lexicon
from closecast.sources.folders import staged

# Words that report or discuss speech, and words that address the reader, in English, German, French and Spanish.
REPORTING_WORDS = frozenset("""
    said says wrote writes called quoted quote reported word term slur insult
    sagte schrieb nannte zitat wort begriff
    dit écrit traité citation mot terme
    dijo escribió llamó cita palabra término
    """.split())
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir dein deine bist euch tu toi vous tú eres usted".split()
)

# Maps leetspeak characters to the letters they represent.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

_SEPARATORS = whitespace + punctuation + "“”„‘’«»‹›…–—¡¿\u00a0"
_OPEN_QUOTE = re.compile(r"""(?:(?<![\w.,!?])["'‘](?!\s)|[“„«])[^"“”«»\n]*\Z""")
_CLOSE_QUOTE = re.compile(r"""[^"“”«»\n]*?(?:(?<!\s)["'’“](?!\w)|[”»])""")
_LETTERS = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = 4, 5, 6, 7
_HITS_SCHEMA = "array<struct<word: string, term: string, edits: int, context: string, chance: double>>"
_HITS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "word": pa.string(),
            "term": pa.string(),
            "edits": pa.int32(),
            "context": pa.string(),
            "chance": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and scoring settings. ``max_training_rows`` caps the training sample and ``max_terms`` the lexicon.

    A term must appear in at least ``min_texts`` toxic texts, have at least ``min_precision`` of its occurrences in
    toxic texts, and reach a log-likelihood ratio of ``min_evidence`` against a uniform distribution. A hit's
    probability is multiplied by ``edit_discount`` per edit, and by ``quoted_discount`` if its context
    (``window_words`` words on each side) is classified as quoted.
    """

    max_training_rows: int = 20_000
    max_terms: int = 5_000
    min_texts: int = 2
    min_precision: float = 0.7
    min_evidence: float = 10.0
    window_words: int = 6
    edit_discount: float = 0.25
    quoted_discount: float = 0.1


class Hit(NamedTuple):
    word: str
    term: str
    edits: int
    context: str


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term probabilities, the base rate for texts with no hits, and an allowlist of benign near-matches.

    An external lexicon can be used without fitting: ``ToxicityModel({"idiot": 0.9})``.
    """

    chances: dict[str, float]
    base_rate: float = 0.0
    ordinary_words: frozenset[str] = frozenset()
    settings: ToxicitySettings = ToxicitySettings()


class _TokenizedTexts:
    """A tokenized batch of texts: ``vocabulary[codes[i]]`` is word ``i``, lowercased and with leetspeak normalized."""

    def __init__(self, texts: pa.Array):
        is_word_byte = np.arange(256) >= 0x80
        is_word_byte[list((ascii_letters + digits + "@$").encode())] = True
        raw_words, self.bounds = split_segments(
            texts, np.outer(is_word_byte, ~is_word_byte)
        )
        normalized = pc.utf8_lower(pc.utf8_trim(raw_words.dictionary, _SEPARATORS))
        for leet_char, letter in LEETSPEAK_MAP.items():
            normalized = pc.replace_substring(normalized, leet_char, letter)
        normalized = normalized.dictionary_encode()
        self.written = raw_words
        self.vocabulary = normalized.dictionary
        self.codes = normalized.indices.to_numpy()[raw_words.indices.to_numpy()]


def classify_context(before: str, after: str) -> str:
    """Classify a hit as ``quoted``, ``aimed`` or ``plain`` from its surrounding text. Quotation marks take priority."""
    if _OPEN_QUOTE.search(before) and _CLOSE_QUOTE.match(after):
        return "quoted"
    sentence = re.split(r"[.!?\n]", before)[-1] + " " + re.split(r"[.!?\n]", after)[0]
    context_words = set(_LETTERS.findall(sentence.lower()))
    return (
        "aimed"
        if context_words & SECOND_PERSON_WORDS
        else "quoted" if context_words & REPORTING_WORDS else "plain"
    )


class _LexiconMatcher:
    """Finds lexicon hits in batches of texts, caching the lookup for each distinct word."""

    def __init__(
        self, lexicon: Lexicon, ordinary_words: frozenset[str], window_words: int
    ):
        def search(words: list[str]) -> list[tuple | None]:
            term_indices, edits = lexicon.search(words)
            matches = [None] * len(words)
            for i in np.flatnonzero(term_indices >= 0):
                if words[i] not in ordinary_words:
                    matches[i] = words[i], lexicon.terms[term_indices[i]], int(edits[i])
            return matches

        self._search = BatchCache(search)
        self._window = window_words

    def hits(self, texts: pa.Array) -> Iterator[list[Hit]]:
        words = _TokenizedTexts(texts)
        matches = self._search(words.vocabulary)
        is_hit = np.fromiter(map(bool, matches), bool, len(matches))[words.codes]
        for start, end in pairwise(words.bounds):
            hit_positions = np.flatnonzero(is_hit[start:end]).tolist()
            raw_words = (
                as_list(words.written[start:end].dictionary_decode())
                if hit_positions
                else []
            )
            yield [
                Hit(*matches[words.codes[start + pos]], self._context(raw_words, pos))
                for pos in hit_positions
            ]

    def _context(self, raw_words: list[str], pos: int) -> str:
        prefix, _, suffix = raw_words[pos].partition(raw_words[pos].strip(_SEPARATORS))
        before = raw_words[max(0, pos - self._window) : pos]
        after = raw_words[pos + 1 : pos + 2 + self._window]
        return classify_context("".join(before) + prefix, suffix + "".join(after))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``hits`` that explain it, without a shuffle.

    Each text is scored independently and in full, so identical texts get identical scores. Texts with no hits,
    including null and empty texts, get the model's base rate.
    """
    settings = model.settings
    lexicon = Lexicon(
        sorted(model.chances, key=lambda term: (-model.chances[term], term))
    )
    # The more known benign words fuzzy-match a term, the more likely an unknown fuzzy match is also benign.
    benign_neighbors = Counter(
        lexicon.terms[i]
        for i in lexicon.search(list(model.ordinary_words))[0]
        if i >= 0
    )

    def score_hit(hit: Hit) -> float:
        prob = (
            model.chances[hit.term]
            * (settings.edit_discount / (1 + benign_neighbors[hit.term])) ** hit.edits
        )
        return {
            "plain": prob,
            "quoted": prob * settings.quoted_discount,
            "aimed": 1 - (1 - prob) ** 2,
        }[hit.context]

    def make_score_fn():
        matcher = _LexiconMatcher(lexicon, model.ordinary_words, settings.window_words)

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            scored_hits = [
                [(*hit, score_hit(hit)) for hit in hits] for hits in matcher.hits(texts)
            ]
            benign_probs = np.array(
                [
                    np.prod([1 - hit[-1] for hit in hits]) if hits else 1.0
                    for hits in scored_hits
                ]
            )
            return [
                pa.array(1 - (1 - model.base_rate) * benign_probs),
                pa.array(scored_hits, _HITS_ARROW_TYPE),
            ]

        return score_batch

    return with_arrow_columns(
        docs, sanitize_utf8(), f"score double, hits {_HITS_SCHEMA}", make_score_fn
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null IDs and other label values are ignored. Identical texts are deduplicated and treated as toxic if any copy is
    labelled toxic. If either class is missing, the lexicon is empty and every score is 0.
    """
    texts = docs.select("doc_id", "text").join(
        broadcast(_sample_labels(labels, settings)), "doc_id"
    )
    with staged(
        texts.groupBy(sanitize_utf8().alias("text")).agg(F.max("toxic").alias("toxic"))
    ) as sample:
        class_stats = sample.groupBy("toxic").agg(
            count("*").alias("texts"), F.sum(F.length("text") + 1).alias("chars")
        )
        if len(class_stats := sorted(class_stats.collect())) < 2:
            return ToxicityModel({}, settings=settings)
        clean, toxic = class_stats
        lexicon = Lexicon(
            _mine_terms(sample, toxic.chars / (clean.chars + toxic.chars), settings)
        )
        return _fit_term_weights(
            _collect_sample_hits(sample, lexicon, settings),
            toxic.texts,
            clean.texts + toxic.texts,
            settings,
        )


def _sample_labels(labels: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Sample at most ``max_training_rows`` IDs, first downsampling by hash to roughly that size in parallel."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    sampled = valid_labels.where(hash_bucket < settings.max_training_rows).groupBy(
        "doc_id"
    )
    sampled = sampled.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    return sampled.orderBy(hash_bucket, "doc_id").limit(settings.max_training_rows)


def _count_term_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield word and stem frequencies for each batch slice.

    To dampen word burstiness, consecutive repeats count once, and ``n`` occurrences in a text count as ``log2(1 + n)``.
    """
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = _TokenizedTexts(batch["text"][row_slice])
            toxic = batch["toxic"][row_slice].to_numpy()
            row_ids, num_rows = np.repeat(
                np.arange(len(toxic)), np.diff(words.bounds)
            ), len(toxic)
            is_run_start = (np.diff(words.codes, prepend=-1) != 0) | (
                np.diff(row_ids, prepend=-1) != 0
            )
            vocabulary = words.vocabulary.cast(pa.string())
            lengths = pc.utf8_length(vocabulary).to_numpy()
            candidates = [((lengths > 1) & (lengths <= MAX_TERM_LENGTH), vocabulary)]
            for length in _STEM_LENGTHS:
                stems = pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(vocabulary, 0, length), STEM_WILDCARD, ""
                )
                candidates.append((lengths > length, stems))
            for is_eligible, terms in candidates:
                terms, mask = (
                    terms.dictionary_encode(),
                    is_eligible[words.codes] & is_run_start,
                )
                term_ids = terms.indices.to_numpy().astype(np.int64)[words.codes[mask]]
                pair_keys, counts = np.unique(
                    term_ids * num_rows + row_ids[mask], return_counts=True
                )
                log_tf, labels = np.log2(1 + counts), toxic[pair_keys % num_rows]
                sums = [
                    np.bincount(pair_keys // num_rows, weights, len(terms.dictionary))
                    for weights in (log_tf, log_tf * labels, labels)
                ]
                columns = [terms.dictionary, *(column.astype(float) for column in sums)]
                yield pa.record_batch(
                    columns, ["term", "uses", "toxic_uses", "toxic_texts"]
                ).filter(sums[0] > 0)


def _mine_terms(
    sample: DataFrame, toxic_prior: float, settings: ToxicitySettings
) -> list[str]:
    """Return the words and stems significantly overrepresented in toxic texts, by descending log-likelihood ratio."""
    freqs = sample.mapInArrow(
        _count_term_frequencies,
        "term string, uses double, toxic_uses double, toxic_texts double",
    )
    totals = freqs.groupBy("term").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in freqs.columns[1:])
    )
    precision = col("toxic_uses") / col("uses")
    clean_component = coalesce(
        (1 - precision) * log((1 - precision) / (1 - toxic_prior)), lit(0.0)
    )
    llr = col("uses") * (precision * log(precision / toxic_prior) + clean_component)
    significant_terms = totals.where(
        (col("toxic_texts") >= settings.min_texts)
        & (precision >= max(settings.min_precision, toxic_prior))
        & (llr >= settings.min_evidence)
    )
    return [
        row.term
        for row in significant_terms.orderBy(llr.desc(), desc("term")).take(
            settings.max_terms
        )
    ]


def _collect_sample_hits(
    sample: DataFrame, lexicon: Lexicon, settings: ToxicitySettings
) -> pd.DataFrame:
    """Collect the sample's unquoted hit counts to the driver, with one row per text and matched word."""

    def make_match_fn():
        matcher = _LexiconMatcher(lexicon, frozenset(), settings.window_words)
        return lambda texts: [
            pa.array(
                [[(*hit, None) for hit in hits] for hits in matcher.hits(texts)],
                _HITS_ARROW_TYPE,
            )
        ]

    hits = with_arrow_columns(
        sample.withColumn("row", xxhash64("text")),
        col("text"),
        f"hits {_HITS_SCHEMA}",
        make_match_fn,
    )
    hits = hits.select("row", "toxic", inline("hits")).where("context != 'quoted'")
    hit_counts = hits.groupBy("row", "toxic", "word", "term", "edits").count()
    return hit_counts.toArrow().to_pandas().sort_values(["row", "word"])


def _fit_term_weights(
    hits: pd.DataFrame, num_toxic: int, texts: int, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit the noisy-OR term probabilities by expectation-maximisation.

    Each probability starts too low for the term to flag a text on its own. Toxic texts that no other term explains
    raise it and clean texts lower it, so a benign word that merely co-occurs with toxic terms keeps a low probability.
    """
    is_low_precision = (
        hits.groupby("word")["toxic"].transform("mean") < settings.min_precision
    )
    ordinary_words = frozenset(hits["word"][is_low_precision & (hits["edits"] > 0)])
    exact_hits = hits[hits["edits"] == 0]
    (row_ids, _), (term_ids, terms) = pd.factorize(exact_hits["row"]), pd.factorize(
        exact_hits["term"]
    )
    counts = exact_hits["count"].to_numpy()
    toxic = exact_hits["toxic"].to_numpy()
    num_unmatched_toxic = num_toxic - exact_hits["row"][toxic == 1].nunique()
    base_rate = num_unmatched_toxic / (texts - exact_hits["row"].nunique() + 1)
    probs = np.full(len(terms), 0.2)
    for _ in range(30):
        scores = 1 - (1 - base_rate) * np.exp(
            np.bincount(row_ids, counts * np.log1p(-probs[term_ids]))
        )
        expected_counts = np.bincount(
            term_ids, toxic * counts * probs[term_ids] / scores[row_ids].clip(1e-9)
        )
        probs = (expected_counts / np.bincount(term_ids, counts)).clip(max=0.99)
    term_probs = {term: float(prob) for term, prob in zip(terms, probs) if prob >= 0.05}
    return ToxicityModel(term_probs, base_rate, ordinary_words, settings)
