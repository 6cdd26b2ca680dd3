import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closecast.llm import queries
from closecast.llm.huffman import HuffmanCode, compute_code_lengths
from closecast.llm.tables import resolve_tokenizer_path
from closecast.llm.token_files import (
    TokenFileSettings,
    read_token_files,
    write_token_files,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS


def pack_token_ids(filename: str, texts: list[str | None]) -> list[bytes]:
    encodings = Tokenizer.from_file(resolve_tokenizer_path(filename)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sampled_from([1, 1, 2, 5, 20, 100, 1000]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    choices = (
        np.array(choice) for choice in product(range(1, limit + 1), repeat=len(counts))
    )
    lengths = compute_code_lengths(np.array([0, *counts]), limit).astype(int)
    assert (
        lengths[0] == 0 and lengths.max() <= limit and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert lengths[1:] @ counts == min(
        choice @ counts for choice in choices if (0.5**choice).sum() <= 1
    )


def test_huffman_codes_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2]), interval=2).encode(
        np.array([1, 4, 0, 3])
    )
    assert f"{int.from_bytes(bits[:2]):016b}" == "0" + "10" + "110" + "111" + "0" * 7
    assert checkpoints.tolist() == [0, 3]


@pytest.mark.parametrize("count", [1, 15, 16, 17, 5000])
def test_decoding_can_start_at_any_checkpoint(count):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 24), interval=16)
    ids = np.random.default_rng(count).integers(40, size=count)
    bits, checkpoints = code.encode(ids)
    assert code.width == 24
    for start in {0, len(checkpoints) // 2, len(checkpoints) - 1}:
        assert (
            code.decode(bits, checkpoints[start:], count - 16 * start).tolist()
            == ids[16 * start :].tolist()
        )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_docs, folder, name, by_word
):
    small_block_settings = TokenFileSettings(
        max_code_bits=12, checkpoint_interval=7, block_bytes=600
    )
    write_token_files(
        odd_docs,
        folder.path,
        resolve_tokenizer_path(name),
        2,
        by_word,
        small_block_settings,
    )
    actual = read_token_files(spark, folder.path).orderBy("start").collect()
    expected = zip(
        [row[0] for row in EDGE_CASE_ROWS],
        pack_token_ids(name, [row[1] for row in EDGE_CASE_ROWS]),
    )
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) // 4 for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, folder.path, resolve_tokenizer_path(name), 2)


def test_empty_input_round_trips(spark, no_docs, folder):
    write_token_files(
        no_docs, folder.path, resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE), 2
    )
    assert read_token_files(spark, folder.path).collect() == []


def test_index_query_matches_reference_tokenizer_and_files_are_compressed(
    spark, sample_dir, tmp_path
):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    packed_ids = pack_token_ids(queries.WORD_TOKENIZER_FILE, docs["text"])
    token_counts = [len(packed) // 4 for packed in packed_ids]
    expected = zip(
        docs["doc_id"],
        [0, *accumulate(token_counts)],
        token_counts,
        map(zlib.crc32, packed_ids),
    )
    assert_same_rows(
        queries.token_file_index(spark, sample_dir, str(tmp_path)), expected
    )
    assert 8 * sum(
        file.stat().st_size for file in tmp_path.glob("blocks/*.parquet")
    ) < 11 * sum(token_counts)
