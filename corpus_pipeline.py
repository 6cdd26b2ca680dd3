"""Convert raw documents to token IDs for training: filter, deduplicate, redact, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and conforms its input to the ``documents`` schema, dropping extra columns.
All stages except the last also return that schema. Every stage returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from closecast.llm import mixing, pieces, pii, queries, simhash, toxicity
from closecast.llm.columns import null_to_empty
from closecast.llm.tables import conform_to_schema, read_corpus, resolve_tokenizer_path
from closecast.session import build_session
from closecast.sources.folders import create_scratch_folder, materialize_to


def _to_document_schema(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, "documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Documents with no ``hits`` are always kept, including those with null text.
    """
    scored_df = toxicity.with_toxicity(
        _to_document_schema(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return _to_document_schema(
        scored_df.where(
            (col("score") < queries.TOXICITY_THRESHOLD) | (size("hits") == 0)
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest ID in each near-duplicate cluster.

    Exact duplicate rows share a cluster, and all texts with no words form a single cluster.
    """
    return simhash.drop_near_duplicates(
        _to_document_schema(docs), queries.NEAR_DUPLICATE_SETTINGS
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. No rows are dropped, and rows without PII are unchanged."""
    redacted_df = pii.redact(pii.with_pii_spans(_to_document_schema(docs)))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return _to_document_schema(redacted_df.withColumn("n_chars", n_chars))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents and return them in training order, one row per occurrence.

    Each document appears zero, one or two times. Texts with no words are excluded.
    """
    docs = _to_document_schema(docs)
    curriculum_df = mixing.build_curriculum(
        docs,
        mixing.assign_schedules_round_robin(docs, queries.SCHEDULE_CYCLE),
        queries.MIX_SETTINGS,
    )
    return _to_document_schema(mixing.round_to_whole_documents(curriculum_df))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``token_ids`` and flag whether they decode back to the original text.

    Null or empty text is encoded as just the end-of-sequence (EOS) token ID.
    """
    model = pieces.PieceModel(resolve_tokenizer_path(queries.PIECE_MODEL_FILE))
    return pieces.encode_pieces(_to_document_schema(docs), model, decode=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == null_to_empty("text")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet and read by the next stage.
    """
    docs = read_corpus(spark, sf_dir)
    previous_scratch_dir = None
    for _, stage in STAGES:
        scratch_dir = create_scratch_folder(spark)
        docs = materialize_to(scratch_dir, stage(spark, docs, sf_dir))
        if previous_scratch_dir:
            previous_scratch_dir.remove()
        previous_scratch_dir = scratch_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
