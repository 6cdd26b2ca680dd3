"""Chat template formatting with round-trip validation, using only built-in DataFrame functions.

    conversation := turn*
    turn         := START field MESSAGE field END
    field        := any text without a control string

Control strings in content are escaped with a backslash after the first character, so ``</s>`` becomes ``<\\/s>``.
Content that already looks escaped gets one more backslash. All other text is unchanged.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    flatten,
    floor,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from closecast.llm.columns import evaluate_once, null_to_empty
from closecast.operators.rows import with_columns_computed_once

_ANY_BACKSLASHES = r"\\*+"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class ChatTemplate:
    """The three turn delimiters, plus reserved strings that a tokenizer would treat as control tokens."""

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for (i, left), (j, right) in product(enumerate(self.controls), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(
                    f"control strings {left!r} and {right!r} can overlap, so parsing would be ambiguous"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.message, self.end, *self.reserved

    def first_characters(self, separator: str = "") -> str:
        """Build a regex capturing the first character of a control string with ``separator`` between its characters."""
        suffixes = {
            text: "".join(separator + re.escape(character) for character in text[1:])
            for text in self.controls
        }
        return (
            "("
            + "|".join(
                f"{re.escape(text[0])}(?={suffix})" for text, suffix in suffixes.items()
            )
            + ")"
        )


def unescape(field: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    return regexp_replace(
        field, template.first_characters(_ANY_BACKSLASHES) + r"\\", "$1"
    )


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted text into an unescaped ``role, text`` struct per turn, or null if it violates the grammar."""
    control_pattern = "|".join(map(re.escape, template.controls))
    turn_delimiters = array(*map(lit, template.controls[:3]))

    def parse_fields(fields: Column) -> Column:
        expected_delimiters = array_repeat(
            turn_delimiters, floor(size(fields) / 3).cast("int")
        )
        delimiters_match = regexp_extract_all(
            formatted, lit(control_pattern), 0
        ) == flatten(expected_delimiters)
        text_outside_turns = F.filter(
            fields, lambda field, index: (index % 3 == 0) & (field != "")
        )

        def parse_turn(_: Column, index: Column) -> Column:
            role, text = (
                unescape(get(fields, 3 * index + offset), template) for offset in (1, 2)
            )
            return struct(role.alias("role"), text.alias("text"))

        return when(
            delimiters_match & (size(text_outside_turns) == 0),
            transform(expected_delimiters, parse_turn),
        )

    return evaluate_once(split(formatted, control_pattern), parse_fields)


def render_turn(
    role: Column, text: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Render a turn as a ``head, body, escaping`` struct, using the lowest escaping level that round-trips.

    Level 0 changes nothing, level 1 escapes control strings, and level 2 also escapes text that already looks escaped.
    """
    expected = array(struct(role.alias("role"), text.alias("text")))

    def try_render(level: int, pattern: str | None) -> Column:
        escaped_role, body = (
            regexp_replace(field, pattern, r"$1\\") if pattern else field
            for field in (role, text)
        )
        head = concat(lit(template.start), escaped_role, lit(template.message))
        candidate = struct(
            head.alias("head"), body.alias("body"), lit(level).alias("escaping")
        )
        return evaluate_once(
            candidate,
            lambda turn: when(
                parse_turns(_concat_turn(turn, template), template) == expected, turn
            ),
        )

    escape_patterns = (
        None,
        template.first_characters(),
        template.first_characters(_ANY_BACKSLASHES),
    )
    return coalesce(
        *(try_render(level, pattern) for level, pattern in enumerate(escape_patterns))
    )


def _concat_turn(rendered: Column, template: ChatTemplate) -> Column:
    return concat(rendered["head"], rendered["body"], lit(template.end))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """Return one row per ``conv_id`` with ``formatted``, ``loss_spans``, ``n_escaped`` (turns) and ``round_trip``.

    ``loss_spans`` holds the end-exclusive code point ranges of text from ``trained_roles``. ``round_trip`` is true if
    parsing the formatted text recovers every source turn. Turns are escaped map-side, before the shuffle; only the
    assembly step collects a conversation, so its text must fit in a single value.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns, a null
    role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    role, text = col("role"), col("text")
    sanitized_cols = (
        make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    )
    rendered_df = with_columns_computed_once(
        turns_df.select("conv_id", "turn", *sanitized_cols),
        {"rendered": render_turn(role, text, template)},
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), role, text
    )
    turn_text = _concat_turn(col("rendered"), template)
    body_end = F.sum(length(turn_text)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(template.end)
    rendered_df = rendered_df.withColumns(
        {"number": row_number().over(turn_window), "end": body_end}
    )
    span = struct((col("end") - length("rendered.body")).alias("start"), "end")
    turn_struct = struct(
        "number",
        turn_text.alias("whole"),
        when(role.isin(*trained_roles), span).alias("span"),
        xxhash64(role, text).alias("source"),
    )
    conversations_df = rendered_df.groupBy("conv_id").agg(
        sort_array(collect_list(turn_struct)).alias("parts"),
        count_if(col("rendered.escaping") > 0).alias("n_escaped"),
    )
    parsed_hashes = transform(
        parse_turns("formatted", template),
        lambda turn: xxhash64(turn["role"], turn["text"]),
    )
    return conversations_df.withColumn(
        "formatted", array_join("parts.whole", "")
    ).select(
        "conv_id",
        "formatted",
        array_compact("parts.span").alias("loss_spans"),
        "n_escaped",
        parsed_hashes.eqNullSafe(col("parts.source")).alias("round_trip"),
    )


def extract_masked_text(
    formatted: Column | str,
    spans: Column | str,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Extract and unescape the text in each loss mask span, then concatenate it without separators."""

    # UTF-32 uses four bytes per code point, so a span can be sliced without scanning from the start.
    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = utf32.substr(
            (4 * span["start"] + 1).cast("int"),
            (4 * (span["end"] - span["start"])).cast("int"),
        )
        return unescape(
            decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32"), template
        )

    span_texts = evaluate_once(
        encode(formatted, "UTF-32"),
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )
    return array_join(span_texts, "")


def summarize_conversations(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and masked text, using only the formatted conversations."""
    parsed_cols = {
        "turns": parse_turns("formatted", template),
        "loss": extract_masked_text("formatted", "loss_spans", template),
    }
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return with_columns_computed_once(conversations_df, parsed_cols).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
        "round_trip",
    )
