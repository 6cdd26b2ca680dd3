from collections import Counter

import numpy as np
import pytest

from closecast.llm import queries
from closecast.llm.mixing import (
    MixSettings,
    build_curriculum,
    assign_schedules_round_robin,
    round_to_whole_documents,
)
from closecast.llm.tables import read_corpus
from tests.comparing import as_tuples
from tests.llm.brute_force import words
from tests.llm.made_up import DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from tests.made_up import table


def redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= over_cap


def test_edge_case_rows_meet_targets_regardless_of_partitioning(odd_docs):
    def collect_curriculum(docs):
        return build_curriculum(
            docs, assign_schedules_round_robin(docs, queries.SCHEDULE_CYCLE)
        ).collect()

    curriculum = collect_curriculum(odd_docs)
    sizes = Counter()
    taken_by_source = Counter()
    taken_by_row = Counter()
    for _, text, _, source, _ in EDGE_CASE_ROWS:
        sizes[source] += len(words(text))
    for row in curriculum:
        taken_by_source[row.source] += row.take
        taken_by_row[row.source, row.slot, row["size"]] += row.take
        assert (row["size"], row.source_size, row.root) == (
            len(words(row.text)),
            sizes[row.source],
            "extra",
        )
        assert row.target == pytest.approx(redistributed_targets(sizes)[row.source])
    assert dict(taken_by_source) == pytest.approx(redistributed_targets(sizes), abs=0.5)
    assert len(taken_by_row) == len(EDGE_CASE_ROWS) and all(
        total <= 2 * key[2] for key, total in taken_by_row.items()
    )
    assert collect_curriculum(odd_docs.repartition(5)) == curriculum


def test_positions_follow_schedules(spark):
    rows = [
        (doc_id, "w " * (1 + doc_id % 3), "en", "abcd"[doc_id % 4], 0)
        for doc_id in range(2400)
    ]
    knots_by_source = {"a": [0.0, 2.0], "b": [4.0, 0.0, 0.0, 2.0], "c": [1.0]}
    schedules = table(
        spark, knots_by_source.items(), "source string, schedule array<double>"
    )
    mix = build_curriculum(
        table(spark, rows, DOCUMENT_SCHEMA),
        schedules,
        MixSettings(budget=1.0, max_epochs=3),
    )
    curriculum = round_to_whole_documents(mix).toArrow().to_pandas()
    assert curriculum.position.is_monotonic_increasing and set(
        curriculum.source
    ) == set(knots_by_source)
    positions = (np.arange(10_000) + 0.5) / 10_000
    for source, knots in knots_by_source.items():
        expected = (
            1600
            * np.interp(positions, np.linspace(0, 1, len(knots)), knots).cumsum()
            / len(positions)
        )
        source_rows = curriculum[curriculum.source == source]
        assert (
            np.abs(
                source_rows["take"].cumsum()
                - np.interp(source_rows.position, positions, expected)
            ).max()
            < 3
        )


def test_curriculum_handles_empty_input_and_null_text(spark, no_docs):
    null_text_docs = table(spark, [(1, None, None, None, None)], DOCUMENT_SCHEMA)
    for docs, expected in [(no_docs, []), (null_text_docs, [(0.0, 0, None)])]:
        mix = build_curriculum(docs, assign_schedules_round_robin(docs, [[1]]))
        assert as_tuples(mix.select("target", "take", "position")) == expected


def test_source_mix_query_returns_each_document_once(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toArrow().to_pandas()
    docs = (
        read_corpus(spark, sample_dir).toArrow().to_pandas().merge(mix, validate="1:1")
    )
    assert len(docs) == len(mix) == 1000 and list(docs["size"]) == [
        len(words(text)) for text in docs.text
    ]
    targets = redistributed_targets(docs.groupby("source")["size"].sum().to_dict())
    assert list(docs.target) == pytest.approx(
        [targets[source] for source in docs.source]
    )
    assert docs.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=0.5001
    )
    assert (docs.taken <= 2 * docs["size"]).all()
