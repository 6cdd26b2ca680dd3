"""Near-duplicate detection using SimHash, with candidate generation by Golay-code fuzzy hashing.

Texts are read once. Fingerprints are then deduplicated, bucketed by the LSH keys from :mod:`closecast.llm.golay`, and
verified by Hamming distance. Each bucket emits a spanning forest of its matches rather than all pairs. Oversized
buckets are split repeatedly until they fit the size limit, without losing any matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from closecast.llm.batches import as_list, with_arrow_columns
from closecast.llm.columns import (
    content_hash,
    null_to_empty,
    aggregate_for_skew_join,
    get_shuffle_partitions,
    temp_column_names,
)
from closecast.llm.components import connected_components
from closecast.llm.golay import MAX_DISTANCE, compute_lsh_keys
from closecast.sources.folders import materialize


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. ``max_bucket`` caps the fingerprints per bucket and affects performance only, not results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    max_bucket: int = 2048

    def __post_init__(self):
        if not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(f"the keys find distances from 0 to {MAX_DISTANCE} bits")
        if self.shingle_words < 1 or self.max_bucket < 2**MAX_DISTANCE:
            raise ValueError(
                f"shingle_words must be 1 or more, and max_bucket {2**MAX_DISTANCE} or more"
            )


def simhash(text: bytes, settings: SimHashSettings = SimHashSettings()) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Only A-Z are lowercased. A text shorter than a shingle is treated as one shingle; a text without words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                words[offset:]
                for offset in range(min(settings.shingle_words, len(words)))
            )
        ),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(settings.seed))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def with_simhash(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of each document's full text."""

    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array([simhash(text, settings) for text in as_list(texts)], pa.int64())
        ]

    return with_arrow_columns(
        docs,
        null_to_empty("text").cast("binary"),
        "fingerprint long",
        lambda: hash_batch,
    )


def find_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, labeling each connected component by its smallest id.

    Null, empty and wordless texts have fingerprint 0 and are matched normally. Rows that share an id are each matched
    on their own text. ``component_id`` is null only if every id in the component is null.
    """
    with_roots = _with_component_roots(
        with_simhash(docs.select("doc_id", "text"), settings).drop("text"), settings
    )
    groups = aggregate_for_skew_join(
        with_roots, ["root"], F.min("doc_id").alias("component_id")
    )
    return with_roots.join(groups, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: smallest id, nulls last, ties broken by content."""
    (key_col,) = temp_column_names(docs, "key")
    other_columns = [
        col("`" + name.replace("`", "``") + "`") for name in docs.drop("text").columns
    ]
    row_hash = content_hash(
        "text", *(column.cast("string") for column in other_columns)
    )
    keyed = docs.withColumn(
        key_col,
        struct(isnull("doc_id").alias("no_id"), "doc_id", row_hash.alias("content")),
    )
    with_roots = _with_component_roots(
        with_simhash(keyed.select(key_col, "text"), settings).drop("text"), settings
    )
    canonical_keys = (
        with_roots.groupBy("root").agg(F.min(key_col).alias(key_col)).select(key_col)
    )
    return keyed.dropDuplicates([key_col]).join(canonical_keys, key_col).drop(key_col)


def _with_component_roots(
    fingerprinted: DataFrame, settings: SimHashSettings
) -> DataFrame:
    df = materialize(fingerprinted)
    roots = connected_components(build_fingerprint_edges(df, settings)).toDF(
        "fingerprint", "root"
    )
    return df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def build_fingerprint_edges(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Build edges between fingerprints that give the same connected components as all pairs within ``max_distance``."""
    # LSH keys are far larger than the fingerprints, so partitions must not be coalesced based on input size.
    fingerprints = (
        df.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(df), xxhash64("fingerprint"))
    )
    members = fingerprints.mapInArrow(_explode_lsh_keys, "key long, fingerprint long")
    small_buckets = []
    while not (
        oversized := materialize(_find_oversized_buckets(members, settings))
    ).isEmpty():
        with_masks = members.join(oversized, "key", "left")
        small_buckets.append(with_masks.where("masks IS NULL").drop("masks"))
        sub_buckets = with_masks.select(
            "key", "fingerprint", explode("masks").alias("mask")
        )
        sub_bucket_key = xxhash64(
            "key", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        members = materialize(
            sub_buckets.select(sub_bucket_key.alias("key"), "fingerprint")
        )
    buckets = (
        reduce(DataFrame.union, small_buckets, members)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return buckets.mapInArrow(
        partial(_find_bucket_edges, max_distance=settings.max_distance),
        "node long, other long",
    )


def _explode_lsh_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(compute_lsh_keys(batch["fingerprint"].to_numpy())),
            ["key", "fingerprint"],
        )


def _find_oversized_buckets(members: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Find oversized buckets and distribute their varying bits round-robin across ``max_distance + 1`` masks.

    By the pigeonhole principle, a matching pair agrees on every bit of at least one mask.
    """
    varying = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets = members.groupBy("key").agg(
        count("*").alias("size"), varying.alias("varying")
    )
    bits = expr(
        "filter(transform(sequence(0, 63), at -> shiftleft(1L, at) & varying), bit -> bit != 0)"
    )
    n_masks = settings.max_distance + 1

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(bits, lambda _, index: index % n_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = array(*map(build_mask, range(n_masks)))
    return buckets.where(col("size") > settings.max_bucket).select(
        "key", masks.alias("masks")
    )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join a partition sorted by key. Each batch's last bucket is buffered, as it may continue in the next."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, np.searchsorted(rows[0], rows[0, -1:]))
        yield _build_spanning_edges(*complete, max_distance)
    yield _build_spanning_edges(*pending, max_distance)


def _build_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest in its component, using union-find on verified matches in these buckets."""
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    remaining_in_bucket = (
        np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
    )
    rows = np.flatnonzero(remaining_in_bucket)
    offset = 1
    while len(rows):
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        rows = rows[remaining_in_bucket[rows] > offset]
        offset = offset + 1
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        [values[non_roots], values[roots[non_roots]]], ["node", "other"]
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
