import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from closecast.llm import queries
from closecast.llm.components import connected_components
from closecast.llm.golay import compute_lsh_keys
from closecast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_duplicate_groups,
    build_fingerprint_edges,
)
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.brute_force import connected_component_ids, words
from tests.llm.made_up import EDGE_CASE_ROWS
from tests.made_up import table


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    hashes = [reference_simhash(row[1]) for row in rows]
    return list(
        zip(
            ids,
            hashes,
            connected_component_ids(
                ids, lambda i, j: (hashes[i] ^ hashes[j]).bit_count() <= 3
            ),
        )
    )


@pytest.mark.parametrize(
    "centre",
    [0, 2**64 - 1, *(random.Random(seed).getrandbits(64) for seed in range(4))],
)
def test_fingerprints_within_hamming_distance_three_share_an_lsh_key(centre):
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    keys, fingerprint_indices = compute_lsh_keys(
        np.array([signed(centre ^ mask) for mask in masks])
    )
    centre_keys, _ = compute_lsh_keys(np.array([signed(centre)]))
    assert len(np.unique(fingerprint_indices[np.isin(keys, centre_keys)])) == len(masks)


def test_lsh_keys_of_unrelated_fingerprints_rarely_collide():
    keys, _ = compute_lsh_keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 50 * 20_000 and len(keys) - len(np.unique(keys)) < 200


@pytest.mark.parametrize(
    "settings", [SimHashSettings(max_distance=2), SimHashSettings(max_bucket=40)]
)
def test_edge_components_match_all_pairs_reference_with_skewed_buckets(spark, settings):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(2)]
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(500)
    )
    hashes = list({rng.choice(centres) ^ mask for mask in masks})
    ids = list(map(signed, hashes))
    expected = connected_component_ids(
        ids, lambda i, j: (hashes[i] ^ hashes[j]).bit_count() <= settings.max_distance
    )
    edges = set(
        as_tuples(
            build_fingerprint_edges(
                table(spark, zip(ids + ids), "fingerprint long"), settings
            )
        )
    )
    assert (
        connected_component_ids(
            ids, lambda i, j: (ids[i], ids[j]) in edges or (ids[j], ids[i]) in edges
        )
        == expected
    )
    assert 2 < len(set(expected)) < len(ids)


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 200)),
        (5, 5),
        (1000, 1000),
        (900, 100),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 200), 900]
    ]
    assert_same_rows(
        connected_components(table(spark, edges, "a long, b long")), expected
    )


def test_deduplication_of_edge_case_rows_matches_reference(odd_docs):
    expected = reference_duplicate_groups(EDGE_CASE_ROWS)
    assert_same_rows(
        find_duplicate_groups(odd_docs),
        [(id_, signed(bits), root) for id_, bits, root in expected],
    )
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    canonical_rows = {
        row for row, (id_, _, root) in zip(EDGE_CASE_ROWS, expected) if id_ == root
    }
    assert_same_rows(deduplicated.select(deduplicated.columns[:5]), canonical_rows)


def test_empty_input_returns_no_groups(no_docs):
    assert find_duplicate_groups(no_docs).collect() == []


def test_near_duplicates_query_matches_reference(spark, data_root):
    rows = as_tuples(pq.read_table(data_root / "sf0.001/documents.parquet"))
    expected = [
        (id_, f"{bits:016x}", root)
        for id_, bits, root in reference_duplicate_groups(rows)
    ]
    assert_same_rows(
        queries.near_duplicates(spark, str(data_root / "sf0.001")), expected
    )
