"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in DataFrame functions.

Stop words are frequent in prose and rare in menus and banners. A spot signature is a stop word (the anchor) plus the
chain of content words after it, so a text's signature set captures its main content and ignores boilerplate.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)

from closecast.llm.columns import evaluate_once, null_to_empty, aggregate_for_skew_join
from closecast.llm.components import connected_components
from closecast.operators.rows import with_columns_computed_once
from closecast.sources.folders import materialize

# Articles, auxiliaries and the most common prepositions and conjunctions in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an the is are was were be been has have had can will do does of to in and that
    der die das den dem des ein eine einen ist sind hat wird und zu von mit
    le la les un une du est sont ont et de en que dans
    el los las una del al es son y por con
    """.split())

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigsSettings:
    """Settings for signature extraction.

    A chain takes every ``spacing``-th content word after an anchor, up to ``chain_length`` words or the end of the text.
    """

    anchors: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2
    spacing: int = 1


def spot_signatures(
    text: Column | str, settings: SpotSigsSettings = SpotSigsSettings()
) -> Column:
    """Return a text's sorted, distinct signature hashes, ignoring case and punctuation.

    A text with no chains falls back to a single hash of all its words, so it only matches texts with the same words.
    """
    offsets = [
        settings.spacing * step - 1 for step in range(1, settings.chain_length + 1)
    ]

    def is_anchor(word: Column) -> Column:
        return word.isin(*settings.anchors)

    def hash_chains(words: Column, content_words: Column) -> Column:
        def hash_chain(position: Column, n_prior_anchors: Column) -> Column:
            chain_words = [
                get(content_words, position - n_prior_anchors + offset)
                for offset in offsets
            ]
            return when(
                chain_words[0].isNotNull(), xxhash64(get(words, position), *chain_words)
            )

        anchor_positions = array_compact(
            transform(words, lambda word, index: when(is_anchor(word), index))
        )
        return sort_array(
            array_distinct(array_compact(transform(anchor_positions, hash_chain)))
        )

    def build_signatures(words: Column) -> Column:
        hashes = evaluate_once(
            F.filter(words, lambda word: ~is_anchor(word)),
            lambda content_words: hash_chains(words, content_words),
        )
        return evaluate_once(
            hashes,
            lambda hashes: when(size(hashes) > 0, hashes).otherwise(
                array(xxhash64(words))
            ),
        )

    return evaluate_once(
        regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{N}\p{M}]+"), 0),
        build_signatures,
    )


def with_signatures(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "signatures",
    settings: SpotSigsSettings = SpotSigsSettings(),
) -> DataFrame:
    """Add the signatures of each row's full text. Null, empty and wordless texts share one signature."""
    return with_columns_computed_once(
        df, {output_col: spot_signatures(text_col, settings)}
    )


def fingerprint(signatures: Column | str) -> Column:
    """Return the MD5 digest of a signature set as 32 hex digits. Identical sets have the same digest."""
    return md5(to_json(signatures))


def length_partition(signatures: Column | str, threshold: float) -> Column:
    """Assign a geometric length partition so that sets with similarity >= ``threshold`` are at most one apart."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return floor(log(size(signatures)) / (_ROUNDING_TOLERANCE - math.log(threshold)))


def pruned_jaccard(left: Column | str, right: Column | str, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 without comparing them if their sizes rule out ``threshold``."""
    sizes = size(left), size(right)
    within_one_partition = (
        F.abs(length_partition(left, threshold) - length_partition(right, threshold))
        <= 1
    )
    similarity = evaluate_once(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return when(
        within_one_partition & (least(*sizes) / greatest(*sizes) >= threshold),
        similarity,
    ).otherwise(0.0)


def cluster_by_similarity(
    docs: DataFrame,
    threshold: float = 0.8,
    settings: SpotSigsSettings = SpotSigsSettings(),
) -> DataFrame:
    """Cluster documents into connected components of pairs with Jaccard similarity >= ``threshold``.

    Returns ``doc_id, fingerprint, class_id`` per input row, including duplicate rows. ``class_id`` is the smallest id
    in the cluster, and is null only if every id in the cluster is null.

    Identical signature sets are indexed once. Each set is first compared with a representative of each of its posting
    lists, which merges large near-duplicate groups in linear time. A second pass compares only sets that are still in
    different components, so no match is lost.
    """
    doc_signatures = with_signatures(docs.select("doc_id", "text"), settings=settings)
    doc_signatures = materialize(
        doc_signatures.select(
            "doc_id", fingerprint("signatures").alias("node"), "signatures"
        )
    )
    signature_sets = materialize(doc_signatures.drop("doc_id").dropDuplicates(["node"]))
    index = materialize(_build_prefix_index(signature_sets, threshold))

    representatives = aggregate_for_skew_join(
        index, ["list"], F.min("node").alias("other")
    )
    initial_components = connected_components(
        _verify_pairs(index.join(representatives, "list"), signature_sets, threshold)
    )
    cross_edges = _verify_pairs(
        _find_cross_component_pairs(
            _with_component_root(index, initial_components), threshold
        ),
        signature_sets,
        threshold,
    )

    with_roots = _with_component_root(
        doc_signatures.drop("signatures"),
        connected_components(initial_components.union(cross_edges)),
    )
    clusters = aggregate_for_skew_join(
        with_roots, ["root"], F.min("doc_id").alias("class_id")
    )
    return with_roots.join(clusters, "root").select(
        "doc_id", col("node").alias("fingerprint"), "class_id"
    )


def _with_component_root(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index on each set's rarest signatures, at least one of which any match must share.

    Each set is indexed in its own length partition and the next one.
    """
    entries = signature_sets.select(
        "node",
        size("signatures").alias("size"),
        length_partition("signatures", threshold).alias("partition"),
        explode("signatures").alias("signature"),
    )
    with_frequency = entries.join(
        aggregate_for_skew_join(entries, ["signature"], count("*").alias("frequency")),
        "signature",
    )
    frequency_rank = (
        row_number().over(Window.partitionBy("node").orderBy("frequency", "signature"))
        - 1
    )
    prefixes = with_frequency.withColumn(
        "remaining", col("size") - frequency_rank
    ).where((col("remaining") / col("size") >= threshold) & (col("frequency") > 1))
    posting_keys = array(
        *(xxhash64("signature", col("partition") + offset) for offset in (0, 1))
    )
    return prefixes.select(
        explode(posting_keys).alias("list"), "node", "size", "remaining"
    )


def _find_cross_component_pairs(index: DataFrame, threshold: float) -> DataFrame:
    """Find cross-component pairs in each posting list with enough remaining signatures to reach ``threshold``."""
    list_roots = index.select("list", "root").distinct()
    root_pairs = list_roots.join(list_roots.toDF("list", "other_root"), "list").where(
        "root < other_root"
    )
    other_index = index.select("list", "root", "node", "size", "remaining")
    other_index = other_index.toDF(
        "list", "other_root", "other", "other_size", "other_remaining"
    )
    max_overlap = least("remaining", "other_remaining")
    can_match = (
        max_overlap / (col("size") + col("other_size") - max_overlap) >= threshold
    )
    return (
        root_pairs.join(index, ["list", "root"])
        .join(other_index, ["list", "other_root"])
        .where(can_match)
    )


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = pairs.select("node", "other").where("node != other").distinct()
    joined = pairs.join(signature_sets, "node").join(
        signature_sets.toDF("other", "other_signatures"), "other"
    )
    return joined.where(
        pruned_jaccard("signatures", "other_signatures", threshold) >= threshold
    ).select("node", "other")
