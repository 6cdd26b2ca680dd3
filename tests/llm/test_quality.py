import random
from collections import Counter

import pyarrow.parquet as pq
import regex

from closecast.llm import queries
from closecast.llm.quality import (
    BoilerplateRules,
    remove_boilerplate,
    with_quality_metrics,
)
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.brute_force import words
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import table

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_stripped_rows(rows: list[tuple], rules: BoilerplateRules) -> list[tuple]:
    def normalize(line):
        return regex.sub(r"[^\p{L}\p{M}0]", "", regex.sub(r"\p{N}+", "0", line.lower()))

    pages = {(row[3], row[1]) for row in rows}
    pages_per_host = Counter(host for host, _ in pages)
    line_counts = Counter(
        (host, line)
        for host, text in pages
        for line in set(map(normalize, (text or "").split("\n")))
    )
    results = []
    for _, text, _, host, _ in rows:
        limit = max(
            rules.always_allowed,
            min(rules.host_share * pages_per_host[host], rules.most_allowed),
        )
        lines = (text or "").split("\n")
        clean_lines = [
            line
            for line in lines
            if not normalize(line) or line_counts[host, normalize(line)] <= limit
        ]
        chars_before, chars_after = (
            sum(len(normalize(line)) for line in group)
            for group in (lines, clean_lines)
        )
        depleted = clean_lines != lines and chars_after < max(
            rules.min_kept_share * chars_before, rules.min_kept_chars
        )
        results.append(
            (text and "\n".join(clean_lines), len(lines) - len(clean_lines), depleted)
        )
    return results


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "a\n", "#|"], [9, 5, 2, 1], k=rng.randrange(60))
        )
        for _ in range(300)
    ]
    rows = EDGE_CASE_ROWS + [
        (1, text, "en", "s", 0) for text in [*texts, "w " * 8, "w " * 9, "w " * 50_000]
    ]
    actual = with_quality_metrics(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    ).select(*MEASURES)
    assert as_tuples(actual) == [reference_quality_metrics(row[1]) for row in rows]


def test_removes_boilerplate_per_host_counting_duplicate_pages_once(spark):
    rules = BoilerplateRules(host_share=0.2, always_allowed=3, most_allowed=10)
    pages = {
        "shop": [
            f"{generate_text(seed, seed)}\n\n© {seed} Shop, all rights reserved"
            for seed in range(1, 20)
        ],
        "blog": [f"{generate_text(7)}\n© 1 shop all rights reserved"] * 30,
        None: [f"MENU\n{generate_text(seed)}\nmenu!" for seed in range(4)],
        "wiki": [
            generate_text(seed) + "\nstub" * (seed < 10) + "\nedit" * (seed < 11)
            for seed in range(80)
        ],
        "news": [
            generate_text(seed) + "\nstub" * (seed < 6) + "\nedit" * (seed < 7)
            for seed in range(30)
        ],
    }
    rows = EDGE_CASE_ROWS + [
        (1, text, "en", host, 0) for host, texts in pages.items() for text in texts
    ]
    actual = remove_boilerplate(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)), rules=rules
    )
    expected = reference_stripped_rows(rows, rules)
    assert_same_rows(
        actual.select("clean_text", "n_removed_lines", "depleted"), expected
    )
    assert {result[1:] for result in expected} == {
        (0, False),
        (1, False),
        (2, False),
        (1, True),
    }


def test_empty_input_returns_no_rows(no_docs):
    assert remove_boilerplate(with_quality_metrics(no_docs)).collect() == []


def test_quality_verdicts_query_matches_reference(spark, sample_dir):
    rows = as_tuples(pq.read_table(f"{sample_dir}/documents.parquet"))
    expected = [
        (
            row[0],
            *reference_quality_metrics(row[1]),
            not reference_quality_metrics(row[1])[-1] and not depleted,
            n_removed,
        )
        for row, (_, n_removed, depleted) in zip(
            rows, reference_stripped_rows(rows, BoilerplateRules())
        )
    ]
    assert_same_rows(queries.quality_verdicts(spark, sample_dir), expected)
