from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from closecast.llm import queries
from closecast.llm.tables import TABLE_SCHEMAS, resolve_tokenizer_path
from closecast.sources.folders import materialize
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import table

# Synthetic documents: "zorblat" is a placeholder toxic term, and the email address is fake.
LABELLED_ROWS = [
    (doc_id, generate_text(doc_id) + " zorblat" * (doc_id % 4 == 0), "en", "s0", 0)
    for doc_id in range(1000, 1080)
]
PII_ROW = 2000, "write to jo@example.com today", "en", "a", 29
NEAR_DUPLICATE_ROW = 2001, generate_text(1, 30_000) + " more", "en", "s0", 0


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    table(spark, LABELLED_ROWS, DOCUMENT_SCHEMA).coalesce(1).write.parquet(
        str(folder / "documents.parquet")
    )
    labels = [(row[0], int(row[0] % 4 == 0)) for row in LABELLED_ROWS]
    table(spark, labels, "doc_id long, toxic int").coalesce(1).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_produces_expected_output(spark, corpus_dir):
    rows = [*EDGE_CASE_ROWS, *LABELLED_ROWS, PII_ROW, NEAR_DUPLICATE_ROW]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA).coalesce(2))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert not stage_outputs or docs.columns == list(TABLE_SCHEMAS["documents"])
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs.append(as_tuples(docs))
    non_toxic, deduplicated, redacted, mixed, encoded = stage_outputs

    assert_same_rows(
        non_toxic, [row for row in rows if "zorblat" not in (row[1] or "")]
    )
    assert sorted(row[0] for row in Counter(non_toxic) - Counter(deduplicated)) == [
        7,
        10,
        20,
        2001,
        2**63 - 1,
    ]
    assert set(redacted) ^ set(deduplicated) == {
        PII_ROW,
        (2000, "write to [EMAIL] today", "en", "a", 22),
    }
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    expected = [(row[0], tokenizer.encode(row[1], add_eos=True)) for row in mixed]
    assert_same_rows([(row[0], row[3]) for row in encoded], expected)


def test_empty_corpus_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
