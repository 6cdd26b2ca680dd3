"""Synthetic test documents. The unusual texts are deliberate edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()


def generate_text(
    seed: int, n_words: int = 60, syllables: list[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        word if rng.random() < 0.7 else rng.choice(["the", "a", "is", "of"])
        for word in words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  leading and trailing  ",
    "ÉCOLE école İ ß ǅ e\u0301 😀 中文 \u00a0no\u2003break\x85 \x00 \x01 \x1c ▁ \ufeff",
    "12345 ... !!! <|endoftext|> <|ENDOFTEXT|> </s> it's don't,DON'T",
    "line\nline\n\n \nline\r\nline",
    "x" * 20_000,
    generate_text(1, 30_000),
]

EDGE_CASE_ROWS = [
    *(
        (10 * i, text, "en", f"s{i % 2}", None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, generate_text(2), None, None, 5),
    (-(2**63), generate_text(3), "de", None, -1),
    (2**63 - 1, generate_text(3), "de", "", 0),
    (7, generate_text(4), "fr", "s0", 9),
    (7, generate_text(4), "fr", "s0", 9),
    (7, generate_text(5), "fr", "s1", 9),
]


def make_documents(
    spark: SparkSession, texts: list[str | None], source: str = "s"
) -> DataFrame:
    return table(
        spark,
        [(doc_id, text, "en", source, 0) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = """
        signatures fingerprint root node score hits token_ids decoded size target take position slot ids spans found
        lang_pred n_words depleted clean_text key toxic label rendered number _key _result _size _measures _found _loss
    """
    return df.withColumns(
        {name: lit("extra") for name in [*column_names.split(), "dotted.name"]}
    )
