"""Read and write a tokenized corpus as Huffman-encoded files, in ascending ``doc_id`` order.

``manifest.json``
    The code length of every token ID, the checkpoint interval and each shard's starting token offset. It is written
    last, so a folder without it is incomplete. Its size scales with the vocabulary size and the number of files.
``blocks/``
    One file per shard, range-partitioned by ``doc_id``. Parquet is only a container for the blocks, so that writes use
    Spark's commit protocol on any file system. Each block holds whole documents and can be decoded independently. It
    stores its token offset in the shard, the document IDs and token counts, the checkpoints, and the encoded bits.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from closecast.llm.batches import (
    BatchCache,
    tokenize_by_segment,
    pack_binary_array,
    flatten_bytes,
    iter_slices,
    sanitize_utf8,
    with_arrow_columns,
)
from closecast.llm.columns import array_sum
from closecast.llm.huffman import HuffmanCode, compute_code_lengths
from closecast.sources.folders import Folder, staged, require_unused_output_folder

BLOCK_SCHEMA = "shard int, offset long, doc_ids array<long>, sizes array<long>, checkpoints array<long>, bits binary"

_MANIFEST_FILE = "manifest.json"
# Blocks are already compressed, and small row groups limit reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = " \x01 "


@dataclass(frozen=True)
class TokenFileSettings:
    """Huffman coding limits and the block size, measured in bytes of unencoded token IDs."""

    max_code_bits: int = 20
    checkpoint_interval: int = 256
    block_bytes: int = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    settings: TokenFileSettings = TokenFileSettings(),
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the token IDs to the new folder ``path``.

    ``by_word`` tokenizes each distinct word once, which is several times faster. It produces the same IDs only if the
    tokenizer discards whitespace and splits letters from trailing punctuation.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first. Rows with duplicate IDs are
    all written, in a deterministic order based on their tokens. Other columns are ignored, and an empty DataFrame
    produces files with no blocks.
    """
    folder = require_unused_output_folder(docs.sparkSession, path)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = np.dtype(np.uint16 if vocab_size <= 1 << 16 else np.uint32)
    make_tokenize_fn = partial(_make_tokenize_fn, definition, end_id, by_word, id_type)
    tokenized = with_arrow_columns(
        docs.select("doc_id", "text"), sanitize_utf8(), "ids binary", make_tokenize_fn
    )
    # The serial number is stable once staged, and lets range partitioning split any number of duplicate rows.
    tiebreakers = xxhash64("ids").alias("content"), monotonically_increasing_id().alias(
        "serial"
    )
    sort_keys = "doc_id", "content", "serial"

    with staged(
        tokenized.select("doc_id", *tiebreakers, "ids"), compression="zstd"
    ) as tokens:
        lengths = compute_code_lengths(
            _count_token_ids(tokens, id_type, vocab_size), settings.max_code_bits
        )
        shards = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        encode_fn = partial(
            _encode_blocks, lengths=lengths, id_type=id_type, settings=settings
        )
        blocks = shards.select(
            spark_partition_id().alias("shard"), "doc_id", "ids"
        ).mapInArrow(encode_fn, BLOCK_SCHEMA)
        blocks.write.options(**_PARQUET_OPTIONS).parquet((folder / "blocks").path)

    shard_sizes = dict(
        _read_blocks(folder)
        .groupBy("shard")
        .agg(F.sum(array_sum(col("sizes"))))
        .collect()
    )
    shard_starts = np.cumsum(
        [
            0,
            *(
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0))
            ),
        ]
    )
    manifest = {
        "code_lengths": lengths.tolist(),
        "checkpoint_interval": settings.checkpoint_interval,
        "shard_starts": shard_starts.tolist(),
    }
    folder.write_json(_MANIFEST_FILE, manifest)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, without a shuffle.

    ``ids`` holds little-endian unsigned 32-bit integers, which training code can load directly with ``frombuffer``.
    """
    folder = Folder(spark, path)
    decode_fn = partial(_decode_documents, manifest=folder.read_json(_MANIFEST_FILE))
    return _read_blocks(folder).mapInArrow(
        decode_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(BLOCK_SCHEMA).parquet((folder / "blocks").path)


def _make_tokenize_fn(definition: str, end_id: int, by_word: bool, id_type: np.dtype):
    # Each Spark task has a single core, so disable tokenizer parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split_table = np.zeros((256, 256), bool)
    split_table[:, list(whitespace.encode())] = by_word
    split_table[np.ix_(list(ascii_letters.encode()), list(b".,;:!?"))] = by_word
    encode = (
        _make_word_encoder(tokenizer)
        if by_word
        else BatchCache(partial(_encode_individually, tokenizer))
    )

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenize_by_segment(texts, split_table, encode, end_id)
        return [pack_binary_array(ids.astype(id_type), offsets)]

    return tokenize_batch


def _encode_individually(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    for text in texts:
        yield np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        ).tobytes()


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], list[bytes]]:
    """Build a cached word encoder that batches cache misses to amortize the tokenizer's high per-call overhead."""
    separator_ids = tokenizer.encode(_WORD_SEPARATOR, add_special_tokens=False).ids
    is_uncased = (
        tokenizer.normalizer
        and tokenizer.normalizer.normalize_str(ascii_letters) == ascii_letters.lower()
    )

    def encode_uncached(words: list[str]) -> Iterator[bytes]:
        for chunk_start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[chunk_start : chunk_start + _WORDS_PER_CALL]
            (encoded,) = _encode_individually(
                tokenizer, [_WORD_SEPARATOR.join([*chunk, ""])]
            )
            end_offsets = 4 * np.flatnonzero(
                np.isin(np.frombuffer(encoded, np.int32), separator_ids)
            )
            if len(separator_ids) == 1 and len(end_offsets) == len(chunk):
                yield from (
                    encoded[start + 4 : end]
                    for start, end in pairwise([-4, *end_offsets.tolist()])
                )
            else:
                yield from _encode_individually(tokenizer, chunk)

    cache = BatchCache(encode_uncached)

    def encode(segments: pa.Array) -> list[bytes]:
        words = pc.ascii_ltrim_whitespace(segments)
        return cache(
            pc.if_else(pc.utf8_is_alpha(words), pc.ascii_lower(words), words)
            if is_uncased
            else words
        )

    return encode


def _count_token_ids(
    tokens: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token ID across the corpus. Each task pre-aggregates to one row per ID."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["ids"]):
                counts += np.bincount(
                    flatten_bytes(batch["ids"][row_slice])[0].view(id_type),
                    minlength=vocab_size,
                )
        yield pa.record_batch([np.flatnonzero(counts), counts[counts > 0]], ["id", "n"])

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    lengths: np.ndarray,
    id_type: np.dtype,
    settings: TokenFileSettings,
) -> Iterator[pa.RecordBatch]:
    codec = HuffmanCode(lengths, settings.checkpoint_interval)
    token_offset = 0
    for batch in batches:
        for row_slice in iter_slices(batch["ids"], settings.block_bytes):
            block = batch[row_slice]
            data, byte_offsets = flatten_bytes(block["ids"])
            bits, checkpoints = codec.encode(data.view(id_type))
            yield pa.record_batch(
                {
                    "shard": block["shard"][:1],
                    "offset": [token_offset],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"].cast(pa.int64())
                    ),
                    "sizes": [np.diff(byte_offsets) // id_type.itemsize],
                    "checkpoints": [checkpoints],
                    "bits": [bits],
                }
            )
            token_offset += len(data) // id_type.itemsize


def _decode_documents(
    batches: Iterator[pa.RecordBatch], manifest: dict
) -> Iterator[pa.RecordBatch]:
    codec = HuffmanCode(manifest["code_lengths"], manifest["checkpoint_interval"])
    for batch in batches:
        for block in batch.to_struct_array():
            sizes = block["sizes"].values.to_numpy()
            offsets = np.r_[0, np.cumsum(sizes)]
            ids = codec.decode(
                block["bits"].as_py(),
                block["checkpoints"].values.to_numpy(),
                offsets[-1],
            )
            block_start = (
                manifest["shard_starts"][block["shard"].as_py()]
                + block["offset"].as_py()
            )
            columns = [
                block["doc_ids"].values,
                block_start + offsets[:-1],
                sizes,
                pack_binary_array(ids.astype("<u4"), offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
