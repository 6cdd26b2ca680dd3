from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from closecast.llm import spotsigs
from closecast.llm.spotsigs import SpotSigsSettings
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.brute_force import connected_component_ids
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import table


def reference_signatures(text, settings=SpotSigsSettings()):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    signatures = set()
    next_words = []
    for word in reversed(words):
        if word not in settings.anchors:
            next_words = [word, *next_words][: settings.spacing * settings.chain_length]
        elif chain := next_words[settings.spacing - 1 :: settings.spacing]:
            signatures.add((word, *chain))
    return frozenset(signatures or {("", *words)})


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    "settings", [SpotSigsSettings(), SpotSigsSettings(chain_length=3, spacing=2)]
)
def test_jaccard_matches_reference_unless_pruned_by_length(spark, settings):
    base = generate_text(1, 200)
    texts = [
        base,
        base.upper() + "!",
        base[:700],
        base[:200],
        base[:600] + generate_text(2),
        "no anchors",
        "the",
        None,
    ]
    pairs = list(combinations(texts, 2))
    df = table(spark, pairs, "one string, other string").coalesce(1)
    for column in df.columns:
        df = spotsigs.with_signatures(df, column, column, settings)
    signature_pairs = [
        sorted((reference_signatures(text, settings) for text in pair), key=len)
        for pair in pairs
    ]
    expected = [
        jaccard(small, large) if len(small) / len(large) >= 0.3 else 0.0
        for small, large in signature_pairs
    ]
    assert [
        row[0]
        for row in df.select(spotsigs.pruned_jaccard("one", "other", 0.3)).collect()
    ] == expected
    assert 1.0 in expected and any(0 < similarity < 1 for similarity in expected)


def test_edge_case_fingerprints_map_one_to_one_to_signature_sets(odd_docs, no_docs):
    signatures_df = spotsigs.with_signatures(odd_docs)
    actual = as_tuples(
        signatures_df.select(
            "text", F.size("signatures"), spotsigs.fingerprint("signatures"), "root"
        )
    )
    assert [size for _, size, *_ in actual] == [
        len(reference_signatures(row[1])) for row in EDGE_CASE_ROWS
    ]
    pairs = {
        (reference_signatures(text), fingerprint) for text, _, fingerprint, _ in actual
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert spotsigs.with_signatures(no_docs).collect() == []


def test_clusters_match_all_pairs_reference(spark):
    words = generate_text(9, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100 + start // 4]) for start in range(0, 240, 12)
    ]
    near_duplicates = [
        f"{generate_text(8, 120)} the {generate_text(seed, 3)}" for seed in range(30)
    ]
    rows = EDGE_CASE_ROWS + [
        (1000 + i, text, "en", "s", 0)
        for i, text in enumerate(sliding_windows + near_duplicates)
    ]
    signatures = [reference_signatures(row[1]) for row in rows]
    expected = connected_component_ids(
        [row[0] for row in rows],
        lambda i, j: jaccard(signatures[i], signatures[j]) >= 0.75,
    )
    actual = spotsigs.cluster_by_similarity(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)), 0.75
    )
    assert_same_rows(
        actual.drop("fingerprint"), zip([row[0] for row in rows], expected)
    )
    assert 1 < len(set(expected[len(EDGE_CASE_ROWS) : -30])) < len(sliding_windows)


def test_empty_input_returns_no_clusters(no_docs):
    assert spotsigs.cluster_by_similarity(no_docs).collect() == []
