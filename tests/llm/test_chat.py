import random
from collections import defaultdict
from hashlib import sha256

import pytest

from closecast.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    summarize_conversations,
)
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.made_up import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_adversarial_turns(template: ChatTemplate) -> list[tuple]:
    """Generate synthetic chat turns from control strings, fragments of them and backslashes."""
    rng = random.Random(5)
    parts = [
        *template.controls,
        *(part for text in template.controls for part in (text[0], text[1:])),
        "\\",
        "😀",
        "\n",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices([*parts, "\\", "\\"], k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (i // 3, i % 3, rng.choice([*roles, make_random_text()]), make_random_text())
        for i in range(900)
    ]
    rows += [
        (None, None, "assistant", text)
        for text in [*EDGE_CASE_TEXTS, "\ufeffmarked", "<\\/s>"]
    ]
    return (
        rows
        + [(1, 1, "assistant", "twice")] * 2
        + [(-5, i, "assistant", "é") for i in range(3000)]
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("$^(",))]
)
def test_turns_and_loss_mask_round_trip(spark, template):
    rows = make_adversarial_turns(template)
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(loss_text), digests[1], True)
        )
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, rows, TURN_SCHEMA)), template
    )
    assert_same_rows(
        summarize_conversations(formatted_df, template).drop(
            "formatted_chars", "n_escaped"
        ),
        expected,
    )


def test_only_conflicting_content_is_escaped(spark):
    # Synthetic chat turns.
    turns = [
        (1, 0, "user", "a < b \\ c"),
        (1, 1, "assistant", "</s>"),
        (1, 2, "user", "<\\/s>"),
    ]
    (result,) = format_conversations(table(spark, turns, TURN_SCHEMA)).collect()
    assert result.formatted == (
        "<|start|>user<|message|>a < b \\ c<|end|>"
        "<|start|>assistant<|message|><\\/s><|end|>"
        "<|start|>user<|message|><\\\\/s><|end|>"
    )
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        "<\\/s>"
    ]
    assert result.n_escaped == 2


def test_parser_returns_null_for_malformed_input(spark):
    valid = "<|start|>a<|message|>b<|end|>"
    texts = [
        "",
        valid,
        f"x{valid}",
        f"{valid}x",
        valid[:-1],
        valid.replace("b", "</s>"),
        "<|message|><|start|><|end|>",
    ]
    parsed = as_tuples(
        table(spark, [(text,) for text in texts], "text string").select(
            parse_turns("text")
        )
    )
    assert [turns for (turns,) in parsed] == [
        [],
        [{"role": "a", "text": "b"}],
        *[None] * 5,
    ]


@pytest.mark.parametrize("end", ["###", "x", "<|start|>", "a\\b", "</s>\n"])
def test_ambiguous_template_raises(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarize_conversations(
            format_conversations(table(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
