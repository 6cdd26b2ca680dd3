import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closecast.llm import queries
from closecast.llm.pieces import PieceModel, decode_pieces, encode_pieces
from closecast.llm.tables import resolve_tokenizer_path
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS
from tests.made_up import table


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(queries.PIECE_MODEL_FILE))


def test_prefix_table_encoder_matches_sentencepiece(model):
    rng, pieces = random.Random(1), list(model.ids)
    texts = pieces + [
        " " * count + suffix for count in range(70) for suffix in ("", "the", "\n", "é")
    ]
    texts += ["".join(rng.choices(pieces, k=6)) for _ in range(4000)]
    texts += [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in ["ab", "-=*", " .\r\n𐍈", "thein "] * 500
    ]
    texts += [char * count for char in "-=*/#_.a" for count in range(70)]
    assert model.encoder(add_end=False)(
        pa.array(texts)
    ).to_pylist() == model.processor.encode(texts)


def test_edge_case_rows_match_sentencepiece(odd_docs, no_docs, model):
    expected_ids = [
        model.processor.encode(row[1] or "", add_eos=True) for row in EDGE_CASE_ROWS
    ]
    actual = encode_pieces(odd_docs, model, decode=True).select(
        "token_ids", "decoded", "root"
    )
    assert as_tuples(actual) == [
        (ids, model.processor.decode(ids), "extra") for ids in expected_ids
    ]
    assert encode_pieces(no_docs, model).collect() == []


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    rng = random.Random(2)
    candidate_ids = [0, 1, 2, 35, 259, 264, 28705, 198, 172, 229, 133, 175, 243, 162]
    sequences = [
        rng.choices([*candidate_ids, rng.randrange(32_000)], k=rng.randrange(1, 7))
        for _ in range(3000)
    ]
    df = table(
        spark,
        [(ids,) for ids in [*sequences, [], None, [None, -1, 32_000]]],
        "token_ids array<int>",
    )
    expected = [
        *map(model.processor.decode, sequences),
        "",
        "",
        model.processor.decode([0, 0, 0]),
    ]
    assert [
        row.decoded for row in decode_pieces(df.coalesce(1), model).collect()
    ] == expected


def test_round_trip_query_matches_sentencepiece(spark, data_root, model):
    expected = []
    for row in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist():
        ids = model.processor.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, ids)), model.processor.decode(ids)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_same_rows(
        queries.piece_round_trip(spark, str(data_root / "sf0.001")), expected
    )
