"""Strict JSON parsing for cases where ``from_json`` alone is too permissive."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)

# Holds the raw input when it is malformed or has a type mismatch.
_CORRUPT_RECORD_COLUMN = "_corrupt_record"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WHITESPACE = " \t\r\n"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'

# Infinity literals that Spark's parser accepts, quoted or unquoted, but that are not allowed in messages.
_NONSTANDARD_INFINITIES = "+INF", "-INF", "+Infinity"


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return try_validate_utf8(col(col_name).cast("string"))


def parse_json_object(col_name: str, ddl: str, numeric_fields: Sequence[str]) -> Column:
    """Parse a binary JSON column into two columns: a ``fields`` struct with schema ``ddl``, and a ``malformed`` flag.

    If the input is not exactly one UTF-8 object, ``fields`` is null and the record is malformed unless it is null or
    blank. A field with the wrong type is set to null and also marks the record as malformed, as does a literal such as
    "+INF" in one of the ``numeric_fields``. Returning a generator expression keeps Spark from repeating the parse.
    """
    validated_text = decode_utf8(col_name)
    text = col(col_name).cast("string")

    def reject_nonstandard_infinities(parsed: Column) -> Column:
        def nullify_invalid_fields(raw_values: Column) -> Column:
            sanitized = parsed
            for field in numeric_fields:
                is_allowed = ~raw_values[field].isin(*_NONSTANDARD_INFINITIES)
                sanitized = sanitized.withField(field, when(is_allowed, parsed[field]))
            return when(sanitized == parsed, parsed).otherwise(
                sanitized.withField(_CORRUPT_RECORD_COLUMN, text)
            )

        string_values = from_json(
            text,
            ", ".join(f"{field} string" for field in numeric_fields),
            _PARSER_OPTIONS,
        )
        needs_check = parsed.isNotNull() & (
            _may_contain_nonstandard_infinity(text) | text.contains("\\u00")
        )
        return when(
            needs_check, transform(array(string_values), nullify_invalid_fields)[0]
        ).otherwise(parsed)

    def validate_record(parsed: Column) -> Column:
        is_corrupt = parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
        is_object = (
            parsed.isNotNull()
            & (~is_corrupt | starts_with_object(text))
            & is_strict_json(text)
        )
        is_blank = text.isNull() | (parsed.isNull() & validated_text.isNotNull())
        parsed_result = struct(parsed.alias("fields"), is_corrupt.alias("malformed"))
        null_result = struct(lit(None).alias("fields"), (~is_blank).alias("malformed"))
        return when(is_object, parsed_result).otherwise(null_result)

    parsed = array(
        from_json(
            validated_text, f"{ddl}, {_CORRUPT_RECORD_COLUMN} string", _PARSER_OPTIONS
        )
    )
    return inline(
        transform(transform(parsed, reject_nonstandard_infinities), validate_record)
    )


def _may_contain_nonstandard_infinity(text: Column) -> Column:
    return text.contains("INF") | text.contains("+Inf")


def is_strict_json(text: Column) -> Column:
    """Check that text already parsed as an object has no trailing content or unquoted nonstandard infinity."""
    has_unquoted_infinity = regexp_replace(text, _STRING_LITERAL, "").rlike(
        "|".join(map(re.escape, _NONSTANDARD_INFINITIES))
    )
    return has_no_trailing_content(text) & ~(
        _may_contain_nonstandard_infinity(text) & has_unquoted_infinity
    )


def starts_with_object(text: Column) -> Column:
    """Check whether the text starts with a well-formed JSON object. The parser ignores trailing content."""
    valid_result = struct(lit(None).cast("string").alias(_CORRUPT_RECORD_COLUMN))
    return from_json(
        text, f"{_CORRUPT_RECORD_COLUMN} string", _PARSER_OPTIONS
    ).eqNullSafe(valid_result)


def has_no_trailing_content(text: Column) -> Column:
    """Check that only whitespace follows the JSON object. The text must start with an object.

    The fast path covers the common case where the first closing brace is the last byte. Otherwise, the object spans
    the whole trimmed text if and only if removing the last character makes it unparseable.
    """
    all_but_last_byte = substr(
        text.cast("binary"), lit(1), octet_length(text) - 1
    ).cast("string")
    ends_at_first_brace = ~all_but_last_byte.contains("}")
    trimmed = rtrim(text, lit(_WHITESPACE))
    return when(ends_at_first_brace, True).otherwise(
        ~starts_with_object(left(trimmed, length(trimmed) - 1))
    )


def parse_tagged_members(text: Column) -> Column:
    """Parse an object's top-level members into a map, prefixing every key and string value with ``s``.

    The tag distinguishes ``1.5`` from ``"1.5"`` when both are read as strings. Duplicate keys are preserved.
    """
    return from_json(
        regexp_replace(text, _STRING_LITERAL, '"s$1"'),
        "map<string, string>",
        _PARSER_OPTIONS,
    )


def strip_tag(tagged_key: Column) -> Column:
    """Remove the tag from a key returned by :func:`parse_tagged_members`."""
    return substr(tagged_key, lit(2))


def json_type(tagged_value: Column) -> Column:
    """Return the JSON type of a value from :func:`parse_tagged_members`."""
    return (
        when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith("s"), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
