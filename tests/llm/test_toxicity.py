import random

from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.llm import queries
from closecast.llm.lexicon import Lexicon, max_edit_distance
from closecast.llm.tables import read_corpus
from closecast.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import table

LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.from_regex(r"[aé]{1,10}\*?", fullmatch=True), max_size=6),
    st.lists(
        st.text("aéz", max_size=11) | st.text("aé", min_size=29, max_size=35),
        max_size=25,
    ),
)
def test_lexicon_search_matches_edit_distance_reference(terms, words):
    def find_best_match(word):
        prefix_matches = [
            (0, 1, n)
            for n, term in enumerate(terms)
            if "*" in term and word[:-1].startswith(term[:-1])
        ]
        candidates = [
            (edit_distance(word, term), 0, n)
            for n, term in enumerate(terms)
            if "*" not in term
        ]
        fuzzy_matches = [
            match
            for match in candidates
            if match[0] <= max_edit_distance(terms[match[2]])
        ]
        edits, _, term_index = min(prefix_matches + fuzzy_matches, default=(0, 0, -1))
        return term_index, edits

    assert list(zip(*Lexicon(terms).search(words))) == list(map(find_best_match, words))


def test_scoring_handles_context_and_misspellings(spark):
    # Synthetic examples of abuse, and of non-toxic text that quotes or discusses it.
    expected = {
        "What an idiot.": True,
        "IDIOT!!! nobody cares": True,
        "such an 1d10t": True,
        "you are an idiat": True,
        "an idiat, and a worthles one": True,
        'First "yes" and then: idiot, and then "no"': True,
        'The sign read "you idiot" in red': False,
        "Sie nannte das „idiot“ und ging": False,
        "The word idiot comes from Greek": False,
        f"{generate_text(1, 50_000)} idiot": True,
    }
    scored = with_toxicity(
        make_documents(spark, list(expected)),
        ToxicityModel({"idiot": 0.95, "worthless": 0.95}),
    )
    assert {row.text: row.score >= 0.3 for row in scored.collect()} == expected


def test_ordinary_words_are_excluded_from_fuzzy_matching(spark):
    model = ToxicityModel(
        {"idiot": 0.95, "worthless": 0.95}, ordinary_words=frozenset({"idiom"})
    )
    (row,) = with_toxicity(
        make_documents(spark, ["idiom idiat wrothless"]), model
    ).collect()
    assert [(hit.word, hit.edits) for hit in row.hits] == [
        ("idiat", 1),
        ("wrothless", 2),
    ]


def test_lexicon_learned_from_noisy_labels_generalizes(spark):
    # The toxic terms are invented placeholder words.
    def make_text(doc_id):
        toxic_terms = (
            random.Random(doc_id).sample(["zorblat", "quuxer", "wexwex"], 2)
            if doc_id % 5 == 0
            else []
        )
        return " ".join([generate_text(doc_id), *toxic_terms])

    rows = EDGE_CASE_ROWS + [
        (doc_id, make_text(doc_id), "en", "s", 0) for doc_id in range(1000, 1200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000, 1200)]
    labels += [
        (None, 1),
        (0, 0),
        (10, 0),
        (1001, None),
        (1002, 7),
        (1000, 1),
        (1000, 0),
        (99_999, 1),
    ]
    model = fit_toxicity(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)),
        table(spark, labels, LABEL_SCHEMA),
    )
    assert {
        term for term, probability in model.chances.items() if probability > 0.3
    } <= {"zorblat", "quuxer", "wexwex"}
    scored = with_toxicity(
        make_documents(spark, list(map(make_text, range(50)))), model
    ).collect()
    assert [row.score >= 0.3 for row in scored] == [
        doc_id % 5 == 0 for doc_id in range(50)
    ]


def test_edge_case_rows_score_at_base_rate(spark, odd_docs, no_docs):
    scored = with_toxicity(
        odd_docs, ToxicityModel({"idiot": 0.9}, base_rate=0.25)
    ).collect()
    assert [(row.score, row.hits, row.root) for row in scored] == [
        (0.25, [], "extra")
    ] * len(EDGE_CASE_ROWS)
    empty_model = fit_toxicity(no_docs, table(spark, [], LABEL_SCHEMA))
    assert {row.score for row in with_toxicity(odd_docs, empty_model).collect()} == {
        0.0
    }
    assert with_toxicity(no_docs, empty_model).collect() == []


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    held_out = scored.where("held_out").toArrow().to_pandas()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
