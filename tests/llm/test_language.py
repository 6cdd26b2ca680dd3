from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from closecast.llm import queries
from closecast.llm.language import fit_language_model, count_ngrams, with_language
from closecast.llm.tables import read_corpus
from tests.comparing import as_tuples
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import table

# Synthetic languages, one of which is a minority class.
SYLLABLES = {
    "aa": "ka lo mi tu ne".split(),
    "bb": "ka lo ri sé zu".split(),
    "cc": "да ни ро ка".split(),
}


def sample(start_seed: int) -> list[tuple]:
    languages = ["aa", "bb"] * 150 + ["cc"] * 12
    return [
        (seed, generate_text(seed, 20, SYLLABLES[lang]), lang, "s", 0)
        for seed, lang in enumerate(languages, start_seed)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    invalid_rows = [
        (1, None, "zz", None, None),
        (2, "123", "zz", None, None),
        (None, "kalo", None, None, None),
    ]
    return with_conflicting_columns(
        table(spark, sample(0) + sample(0)[:5] + invalid_rows, DOCUMENT_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_ngram_counts_match_reference_regardless_of_adjacent_texts():
    texts = ["", "Abab, é1😀", "zzz z"]
    _, counts, offsets = count_ngrams(pa.array(texts), 3)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        padded = (
            "   "
            + "".join(char.lower() if char.isalpha() else " " for char in text)
            + "   "
        )
        expected = Counter(
            padded[i : i + size] for i in range(len(text) + 3) for size in (1, 2, 3)
        )
        assert sorted(counts[start:end]) == sorted(expected.values())


def test_classifies_unseen_texts_with_sparse_calibrated_model(spark, model):
    unseen_df = table(spark, sample(1000), DOCUMENT_SCHEMA).coalesce(1)
    predictions = with_language(unseen_df, model).toArrow().to_pandas()
    assert (
        model.languages == ("aa", "bb", "cc")
        and (predictions.lang == predictions.lang_pred).all()
    )
    # About 43 texts are held out; if all are classified correctly, Laplace smoothing gives a probability of 44/45.
    assert predictions.score.mean() == pytest.approx(44 / 45, abs=0.01)
    assert 0.05 < (model.weights == 0).mean() < 1


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = fit_language_model(labelled.repartition(3))
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    predictions = as_tuples(with_language(odd_docs, model).select("lang_pred", "score"))
    assert [lang == "und" for lang, _ in predictions] == [
        not any(map(str.isalpha, row[1] or "")) for row in EDGE_CASE_ROWS
    ]
    assert all(
        score == 0 if lang == "und" else 1 / 3 <= score <= 1
        for lang, score in predictions
    )


def test_handles_empty_and_single_language_training_data(spark, no_docs):
    docs = make_documents(spark, ["word"])
    for train_df, expected in [(no_docs, ("und", 0.0)), (docs, ("en", 1.0))]:
        model = fit_language_model(train_df)
        assert as_tuples(with_language(docs, model).select("lang_pred", "score")) == [
            expected
        ]
        assert with_language(no_docs, model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir).join(
        read_corpus(spark, sample_dir), "doc_id"
    )
    held_out = predictions.where("held_out").toArrow().to_pandas()
    assert (
        280 < len(held_out) < 390
        and (held_out.lang == held_out.lang_pred).mean() > 0.99
    )
