"""Queries that apply the operators to full tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from closecast.llm import (
    language,
    mixing,
    pieces,
    pii,
    quality,
    simhash,
    token_files,
    toxicity,
)
from closecast.llm.tables import read_corpus, resolve_tokenizer_path
from closecast.sources.folders import resolve_output_folder

TOXICITY_THRESHOLD = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NEAR_DUPLICATE_SETTINGS = simhash.SimHashSettings(shingle_words=3, max_distance=3)
MIX_SETTINGS = mixing.MixSettings(budget=1.5, max_epochs=2)
# Schedules with mean weights of 3, 1 and 2: decreasing, increasing, and peaking halfway through training.
SCHEDULE_CYCLE = (4.0, 2.0), (0.5, 1.5), (1.5, 2.5, 1.5)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, holding out one of four folds."""
    labels = read_corpus(spark, data_dir, "labels").where(~_is_held_out(4, 2))
    return toxicity.fit_toxicity(read_corpus(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    return toxicity.with_toxicity(
        read_corpus(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out(4, 2).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").cast("long").alias("n_hits"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    model = pieces.PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return pieces.encode_pieces(
        read_corpus(spark, data_dir), model, decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, its source's target, and its first position in the curriculum."""
    docs = read_corpus(spark, data_dir)
    curriculum = mixing.build_curriculum(
        docs, mixing.assign_schedules_round_robin(docs, SCHEDULE_CYCLE), MIX_SETTINGS
    )
    by_document = curriculum.groupBy(
        "source", "slot", "doc_id", "size", "source_size", "target"
    )
    return by_document.agg(
        F.sum("take").alias("taken"), F.min("position").alias("first_position")
    ).drop("source", "slot")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_duplicate_groups(
        read_corpus(spark, data_dir), NEAR_DUPLICATE_SETTINGS
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""
    path = resolve_output_folder(spark, output).path
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_corpus(spark, data_dir), path, tokenizer_path, EOS_TOKEN_ID, by_word=True
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(rule_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_matches = F.filter("spans", lambda span: ~span["learned"])
    return pii.with_pii_spans(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, pii.PII_TYPES),
        sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (size("spans") - size(rule_matches)).cast("long").alias("n_learned"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with one of three folds held out."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _is_held_out(3, 1))
    model = language.fit_language_model(docs.where("NOT held_out"))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes both the quality and boilerplate checks."""
    evaluated = quality.remove_boilerplate(
        quality.with_quality_metrics(read_corpus(spark, data_dir))
    )
    passes_checks = ~col("base_failed") & ~col("depleted")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        passes_checks.alias("kept"),
        "n_removed_lines",
    )
