"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. The weights are fitted on a bounded sample by FTRL-Proximal
with an elastic-net penalty (McMahan et al., 2013): in each epoch every shard trains online from the global state, and
Spark averages the per-shard updates. One additional shard is held out to calibrate the softmax temperature.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from closecast.llm.batches import (
    as_list,
    iter_slices,
    sanitize_utf8,
    with_arrow_columns,
)
from closecast.sources.folders import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# A slice has at most 4,097 rows, so a row index and an n-gram's hash bucket can be packed into 32 bits.
_SLICE_SIZE = 1 << 20
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters. ``max_training_rows`` caps the expected sample size, split evenly across languages."""

    max_training_rows: int = 8_000
    longest_ngram: int = 3
    shards: int = 6
    epochs: int = 2
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


def count_ngrams(
    texts: pa.Array, max_n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed n-grams in a slice of texts and return buckets, counts and per-text offsets (CSR layout).

    Letters are lower-cased and all other characters become spaces. Texts are padded with spaces, so each has at least
    one n-gram.
    """
    padded = [" " * max_n + text for text in as_list(texts)]
    code_points = np.frombuffer(
        "".join([*padded, " " * max_n]).encode("utf-32-le"), np.uint32
    )
    char_map = np.bincount(code_points).astype(np.uint32)
    alphabet = np.flatnonzero(char_map)
    char_map[alphabet] = [
        ord(char.lower()[0] if char.isalpha() else " ") for char in map(chr, alphabet)
    ]
    normalised = char_map[code_points]
    size = len(code_points) - max_n

    row_start_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _BUCKET_BITS
    row_prefixes = np.repeat(row_start_keys[:-1], list(map(len, padded)))
    keys = np.empty((max_n, size), np.uint32)
    hashes = np.zeros(size, np.uint32)
    for order in range(max_n):
        hashes = (
            hashes ^ hashes >> 15 ^ normalised[order : order + size]
        ) * _HASH_MULTIPLIER
        keys[order] = row_prefixes | hashes >> 32 - _BUCKET_BITS
    keys = keys.ravel()
    keys.sort()
    starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
    return (
        keys[starts] % _BUCKETS,
        np.diff(starts, append=len(keys)),
        np.searchsorted(keys[starts], row_start_keys),
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``features`` maps each hash bucket to its row in ``idf`` and ``weights``. Row 0 is reserved for unseen buckets.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    features: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's feature indices and L2-normalised TF-IDF values, using sublinear term frequency."""
        for chunk in iter_slices(texts, _SLICE_SIZE):
            buckets, counts, offsets = count_ngrams(texts[chunk], self.longest_ngram)
            features = self.features[buckets]
            values = (1 + np.log(counts)) * self.idf[features]
            values /= np.repeat(
                np.sqrt(np.add.reduceat(values**2, offsets[:-1])).clip(1e-12),
                np.diff(offsets),
            )
            yield from (
                (features[start:end], values[start:end])
                for start, end in pairwise(offsets)
            )

    def logits(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [
                values @ self.weights.take(features, axis=0)
                for features, values in self.vectors(texts)
            ]
        )


def fit_language_model(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a language classifier on the ``text`` and ``lang`` columns. The result does not depend on partitioning.

    Rows with a null language or no letters are ignored, and the training sample is deduplicated. If no rows remain,
    the model has no languages. Model size is bounded by the number of hash buckets and ``MAX_LANGUAGES``; more
    languages than that raise ``ValueError``.
    """
    docs = labelled_docs.select(
        sanitize_utf8().alias("text"), col("lang").cast("string")
    )
    docs = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sizes = dict(docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    features, idf = _compute_idf(docs, sum(sizes.values()), settings.longest_ngram)
    model = LanguageModel(
        tuple(sorted(sizes)),
        settings.longest_ngram,
        features,
        idf,
        np.zeros((len(idf), len(sizes))),
    )
    if len(sizes) < 2:
        return model
    with staged(_stratified_sample(docs, sizes, settings)) as sample:
        state = np.zeros((len(idf), 2, len(sizes)))
        for _ in range(settings.epochs):
            state = _train_epoch(
                sample.where(col("shard") < settings.shards), model, state, settings
            )
        model = replace(model, weights=_compute_ftrl_weights(state, settings))
        return replace(
            model,
            temperature=_fit_temperature(
                sample.where(col("shard") == settings.shards), model
            ),
        )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, predicted from each row's full text with no shuffle.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    between languages go to the first in code point order.
    """

    def predict(texts: pa.Array) -> list[pa.Array]:
        probs = softmax(model.logits(texts) / model.temperature)
        predictions = pa.array(model.languages).take(probs.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, probs.max(axis=1), 0.0),
        ]

    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    return with_arrow_columns(
        docs, sanitize_utf8(), "lang_pred string, score double", lambda: predict
    )


def _compute_idf(
    docs: DataFrame, num_docs: int, max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["text"], _SLICE_SIZE):
                counts += np.bincount(
                    count_ngrams(batch["text"][chunk], max_n)[0], minlength=_BUCKETS
                )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["bucket", "texts"]
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    doc_freqs = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
        .sort_by("bucket")
    )
    features = np.zeros(_BUCKETS, np.int32)
    features[doc_freqs["bucket"].to_numpy()] = np.arange(1, len(doc_freqs) + 1)
    return (
        features,
        np.r_[0, 1 + np.log((1 + num_docs) / (1 + doc_freqs["texts"].to_numpy()))],
    )


def _stratified_sample(
    docs: DataFrame, sizes: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Return a deduplicated sample, stratified by language, with columns ``text, label, draw, shard``.

    Languages with very few texts are excluded from the calibration shard.
    """
    languages = sorted(sizes)
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    size = get(lit([sizes[language] for language in languages]), col("label"))
    hashed = docs.select("text", label.alias("label"), xxhash64("text").alias("draw"))
    sample = hashed.where(
        pmod("draw", lit(1 << 48)) / (1 << 48)
        < settings.max_training_rows / len(sizes) / size
    )
    num_shards = when(size >= 4 * settings.shards, settings.shards + 1).otherwise(
        settings.shards
    )
    return sample.distinct().withColumn("shard", pmod(F.hash("draw"), num_shards))


def _compute_ftrl_weights(state: np.ndarray, settings: LanguageSettings) -> np.ndarray:
    """Compute FTRL weights from the adjusted and squared gradient sums. L1 sets small weights to exactly 0."""
    grad_sums, squared_sums = state[:, 0], state[:, 1]
    thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - settings.l1, 0)
    return -thresholded / (
        (settings.beta + np.sqrt(squared_sums)) / settings.alpha + settings.l2
    )


def _train_epoch(
    df: DataFrame,
    model: LanguageModel,
    init_state: np.ndarray,
    settings: LanguageSettings,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        state = init_state.copy()
        vectors = model.vectors(shard["text"].combine_chunks())
        for (features, values), label in zip(vectors, shard["label"].to_numpy()):
            accumulators = state[features]
            weights = _compute_ftrl_weights(accumulators, settings)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            sq_sums = accumulators[:, 1] + gradient**2
            accumulators[:, 0] += (
                gradient
                - (np.sqrt(sq_sums) - np.sqrt(accumulators[:, 1]))
                / settings.alpha
                * weights
            )
            accumulators[:, 1] = sq_sums
            state[features] = accumulators
        deltas = (state - init_state).ravel()
        return pa.table({"cell": np.flatnonzero(deltas), "change": deltas[deltas != 0]})

    deltas = df.groupBy("shard").applyInArrow(train_shard, "cell long, change double")
    # Sum as decimal so the result does not depend on the order in which shards are aggregated.
    mean = F.sum(col("change").cast("decimal(24, 12)")).cast("double") / count("*")
    mean_deltas = deltas.groupBy("cell").agg(mean).toArrow()
    state = init_state.copy()
    state.ravel()[mean_deltas[0].to_numpy()] += mean_deltas[1].to_numpy()
    return state


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on the holdout set, or 1 if the set is empty.

    As in Platt scaling, targets are smoothed by one unseen error, so perfect holdout accuracy does not imply certainty.
    """
    candidates = np.geomspace(0.05, 20, 121)
    eps = 1 / (holdout.count() + 2)
    n_langs = len(model.languages)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = model.logits(batch["text"])
            targets = np.where(
                np.arange(n_langs) == batch["label"].to_numpy()[:, None],
                1 - eps,
                eps / (n_langs - 1),
            )
            loss = [
                -(targets * np.log(softmax(logits / temperature).clip(1e-300))).sum()
                for temperature in candidates
            ]
            yield pa.record_batch({"temperature": candidates, "loss": loss})

    losses = (
        holdout.mapInArrow(compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min(
        ((round(loss, 6), temperature) for temperature, loss in losses.collect()),
        default=(0, 1.0),
    )[1]
