"""Text quality metrics and per-host boilerplate removal, using only built-in DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from closecast.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    content_hash,
    null_to_empty,
    aggregate_for_skew_join,
    temp_column_names,
    array_sum,
    split_words,
)
from closecast.sources.folders import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class TextQualityRules:
    """Thresholds for text length and repetition.

    A text fails if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` percent of its words
    are in repeated n-grams of length ``window_words``.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for detecting boilerplate lines and flagging documents with too little text after their removal.

    A line is boilerplate if its document frequency exceeds ``host_share`` of its host's documents, with that limit
    clamped between ``always_allowed`` and ``most_allowed``. A document with removed lines is flagged as ``depleted``
    unless it retains both ``min_kept_share`` and ``min_kept_chars`` of its text.
    """

    host_share: float = 0.01
    always_allowed: int = 5
    most_allowed: int = 100
    min_kept_share: float = 0.25
    min_kept_chars: int = 50


def with_quality_metrics(
    docs: DataFrame, rules: TextQualityRules = TextQualityRules()
) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words in
    repeated n-grams, including the first occurrence. All metrics are 0 for null or empty text.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words, rules.window_words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    (metrics_col,) = temp_column_names(docs, "measures")
    df = docs.withColumn(metrics_col, evaluate_once(split_words(text), compute_metrics))
    df = df.withColumns(
        {name: col(metrics_col)[name] for name in df.schema[metrics_col].dataType.names}
    ).drop(metrics_col)
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-grams by 64-bit hash makes duplicates adjacent, in O(n log n) time for n words.
    """

    def hash_ngram(_: Column, start: Column) -> Column:
        return xxhash64(*(get(words, start + offset) for offset in range(ngram_size)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, index - 1)["hash"],
                get(sorted_ngrams, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, index: least(
                    start - get(starts, index - 1), lit(ngram_size)
                ),
            )
        )

    def count_repeated_words(hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                hashes,
                lambda value, index: struct(value.alias("hash"), index.alias("start")),
            )
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            evaluate_once(
                evaluate_once(sorted_ngrams, find_duplicate_starts), count_covered_words
            ),
        ).otherwise(0)

    return evaluate_once(
        transform(F.slice(words, ngram_size, size(words)), hash_ngram),
        count_repeated_words,
    )


def normalise_lines(text: Column | str) -> Column:
    """Split text into lowercase lines, replacing each number with 0 and keeping only letters, combining marks and 0."""
    masked_text = regexp_replace(lower(null_to_empty(text)), r"\p{N}+", "0")
    return split(regexp_replace(masked_text, r"[^\p{L}\p{M}0\n]+", ""), "\n")


def remove_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    rules: BoilerplateRules = BoilerplateRules(),
) -> DataFrame:
    """Add ``clean_text`` (the text without its host's boilerplate lines), ``n_removed_lines`` and ``depleted``.

    Identical texts from the same host count as one document regardless of id, so duplicates do not inflate line
    frequencies. Null is treated as a regular host. Lines without letters or numbers are retained. A document with no
    removed lines, including a null or empty one, is never ``depleted``. Only hashes are shuffled unless ``clean_text``
    is used.
    """
    key_col, removal_col = temp_column_names(docs, "key", "loss")
    keyed = docs.withColumn(key_col, content_hash(host_col, "text"))
    line_hashes = transform(
        normalise_lines("text"),
        lambda line: struct(xxhash64(line).alias("hash"), length(line).alias("chars")),
    )
    hashed_docs = keyed.select(
        col(key_col).alias("key"),
        xxhash64(host_col).alias("host"),
        line_hashes.alias("lines"),
    )
    hashed_docs = materialize(hashed_docs.dropDuplicates(["key"]))

    def remove_lines(line_numbers: Column) -> Column:
        def join_remaining_lines(lines: Column) -> Column:
            remaining_indices = array_except(
                sequence(lit(0), size(lines) - 1), line_numbers
            )
            return array_join(
                transform(remaining_indices, lambda index: get(lines, index)), "\n"
            )

        return when(line_numbers.isNull(), col("text")).otherwise(
            evaluate_once(split("text", "\n"), join_remaining_lines)
        )

    output_columns = {
        "clean_text": remove_lines(col(removal_col)["numbers"]),
        "n_removed_lines": coalesce(
            array_size(col(removal_col)["numbers"]), lit(0)
        ).cast("long"),
        "depleted": coalesce(col(removal_col)["depleted"], lit(False)),
    }
    return (
        keyed.join(
            _summarize_removed_lines(hashed_docs, rules).toDF(key_col, removal_col),
            key_col,
            "left",
        )
        .withColumns(output_columns)
        .drop(key_col, removal_col)
    )


def _summarize_removed_lines(
    hashed_docs: DataFrame, rules: BoilerplateRules
) -> DataFrame:
    """Return the line numbers to remove and the ``depleted`` flag for each document that contains boilerplate."""
    lines = hashed_docs.select(
        "key", "host", posexplode("lines").alias("number", "entry")
    ).where("entry.chars > 0")
    lines = lines.select(
        "key",
        "host",
        "number",
        "entry.chars",
        xxhash64("host", "entry.hash").alias("line"),
    )
    removed = lines.join(_find_frequent_lines(hashed_docs, rules), "line").groupBy(
        "key"
    )
    removed = removed.agg(
        collect_list("number").alias("numbers"), F.sum("chars").alias("lost")
    )
    doc_stats = removed.join(
        hashed_docs.select("key", array_sum(col("lines.chars")).alias("chars")), "key"
    )
    min_chars = greatest(rules.min_kept_share * col("chars"), lit(rules.min_kept_chars))
    is_too_short = col("chars") - col("lost") < min_chars
    return materialize(
        doc_stats.select(
            "key", struct("numbers", is_too_short.alias("depleted")).alias("loss")
        )
    )


def _find_frequent_lines(hashed_docs: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Find lines whose document frequency exceeds their host's limit.

    Lines are deduplicated within each document, so a plain count with partial aggregation gives the document frequency.
    """
    line_hashes = hashed_docs.select(
        "host", explode(array_distinct("lines.hash")).alias("hash")
    )
    counts = (
        line_hashes.groupBy("host", "hash")
        .count()
        .where(col("count") > rules.always_allowed)
    )
    limit = least(rules.host_share * count("*"), lit(rules.most_allowed))
    frequent_lines = counts.join(
        aggregate_for_skew_join(hashed_docs, ["host"], limit.alias("allowed")), "host"
    ).where("count > allowed")
    return materialize(frequent_lines.select(xxhash64("host", "hash").alias("line")))
