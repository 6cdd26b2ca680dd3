"""SentencePiece BPE encoding, using a prefix table, and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text.
Each prefix therefore has exactly one possible last piece: of the pieces ending there, the one compatible with the
preceding piece. A single Aho-Corasick pass fills this table, and the token ids are recovered by backtracking.

The sentencepiece package supplies the vocabulary and the normaliser; its encoder is not used.
"""

import math
from array import array
from collections.abc import Callable
from contextlib import suppress
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from closecast.llm.batches import (
    BatchCache,
    as_list,
    tokenize_by_segment,
    pack_binary_array,
    flatten_bytes,
    sanitize_utf8,
    with_arrow_columns,
)

_SPACE_MARKER = "▁"
_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 16
_MAX_CACHE_BYTES = 48 << 20
_SLICE_SIZE = 1 << 20


class PieceModel:
    """A BPE model with byte fallback and no user-defined pieces. Its memory usage depends only on the vocabulary."""

    def __init__(self, model_file: str):
        self.processor = processor = SentencePieceProcessor(model_file=model_file)
        self.pieces = processor.id_to_piece(list(range(len(processor))))
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback")
        self.is_control = np.array(
            [processor.is_control(id_) for id_ in range(len(processor))]
        )
        special_ids = {
            *self.byte_ids,
            processor.unk_id(),
            *np.flatnonzero(self.is_control).tolist(),
        }
        self.ids = {
            piece: id_
            for id_, piece in enumerate(self.pieces)
            if id_ not in special_ids
        }
        self.scores = {
            piece: processor.get_score(id_) for piece, id_ in self.ids.items()
        }
        if not set("".join(self.ids)) <= self.ids.keys():
            raise ValueError(
                f"{model_file} has pieces that are not merged from its own characters"
            )
        self.histories = {
            piece: history
            for piece in self.ids
            if (history := self._merge_history(piece))
        }
        self.cuts = self._safe_cuts()
        self.surfaces = self._surfaces()

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return (first symbol, last symbol, next merge score) per merge step, or None if the piece is unreachable."""
        symbols, history = list(piece), []
        while len(symbols) > 1:
            scores = [
                self.scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            index = scores.index(best_score := max(scores))
            if best_score == _NO_MERGE_SCORE:
                return None
            history.append((symbols[0], symbols[-1], best_score))
            symbols[index : index + 2] = [
                self.pieces[self.ids[symbols[index] + symbols[index + 1]]]
            ]
        return [*history, (piece, piece, _NO_MERGE_SCORE)]

    def compatible(self, left: str, right: str) -> bool:
        """Return whether two adjacent pieces form with no merge across their boundary. Ties merge leftmost first."""
        left_steps = iter(self.histories[left])
        right_steps = iter(self.histories[right])
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self.scores.get(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _safe_cuts(self) -> np.ndarray:
        """Build a lookup table of the byte pairs at which a text can be safely split.

        A merge cannot cross a character boundary if the bytes on either side are not adjacent in any piece.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split

    def _surfaces(self) -> pa.Array:
        """Return the decoded bytes of every id: all mid-text forms, followed by all text-initial forms."""
        initial_forms = [
            self.processor.decode([id_]).encode() for id_ in range(len(self.pieces))
        ]
        for byte, id_ in enumerate(self.byte_ids):
            initial_forms[id_] = bytes([byte])
        mid_text_forms = list(initial_forms)
        for piece, id_ in self.ids.items():
            mid_text_forms[id_] = piece.replace(_SPACE_MARKER, " ").encode()
        return pa.array(mid_text_forms + initial_forms, pa.large_binary())

    def encoder(self, add_end: bool) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as token ids, caching the result for each distinct segment."""
        automaton = ahocorasick.Automaton()
        for piece in self.histories:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self.compatible)

        def encode_segment(segment: str) -> bytes:
            # last_piece[n] ends the prefix of length n. It is None for n = 0 and after an unknown character.
            last_piece = [None] * (len(segment) + 1)
            for index, piece in automaton.iter(segment):
                if last_piece[index + 1] is None:
                    prev_piece = last_piece[index + 1 - len(piece)]
                    if prev_piece is None or is_compatible(prev_piece, piece):
                        last_piece[index + 1] = piece
            ids, end = array("i"), len(segment)
            while end:
                if piece := last_piece[end]:
                    ids.append(self.ids[piece])
                    end -= len(piece)
                else:
                    end -= 1
                    ids.extend(
                        self.byte_ids[byte] for byte in reversed(segment[end].encode())
                    )
            return ids[::-1].tobytes()

        cache = BatchCache(
            lambda segments: map(encode_segment, segments), _MAX_CACHE_BYTES
        )

        def encode(texts: pa.Array) -> pa.ListArray:
            normalised = pa.array(
                list(map(self.processor.normalize, as_list(texts))), pa.large_string()
            )
            ids, offsets = tokenize_by_segment(
                normalised,
                self.cuts,
                cache,
                self.processor.eos_id() if add_end else None,
            )
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

        return encode

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self.pieces)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.processor.unk_id())
        offsets = np.r_[0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        is_control = self.is_control[ids]
        non_control_indices = np.r_[np.flatnonzero(~is_control), len(ids)]
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += vocab_size
        data, byte_offsets = flatten_bytes(self.surfaces.take(ids))
        is_continuation_after_control = np.isin(
            ids[1:][is_control[:-1]] % vocab_size, self.byte_ids[0x80:0xC0]
        )
        if not is_continuation_after_control.any():
            with suppress(pa.ArrowInvalid):
                return pack_binary_array(data, byte_offsets[offsets]).cast(pa.string())
        # Fall back to sentencepiece to replace invalid UTF-8 sequences, which the encoder never produces.
        rows = (ids[start:end] % vocab_size for start, end in pairwise(offsets))
        return pa.array(
            [self.processor.decode(row_ids.tolist()) for row_ids in rows], pa.string()
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_end: bool = True, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` by encoding each full text. If ``decode`` is set, also add the round-tripped ``decoded`` text.

    A null or empty text yields only the EOS id (if ``add_end`` is set). Rows are encoded independently, with no
    deduplication or shuffle.
    """

    def make_tokenizer():
        encode = model.encoder(add_end)

        def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encode(texts)
            return [ids, model.decode(ids)] if decode else [ids]

        return tokenize_batch

    output_schema = (
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    return with_arrow_columns(
        docs, sanitize_utf8(), output_schema, make_tokenizer, _SLICE_SIZE
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    Null lists are treated as empty, control ids are dropped, null and out-of-vocabulary ids decode as the unknown
    piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    ids = col("token_ids").cast("array<int>")
    return with_arrow_columns(
        df,
        ids,
        "decoded string",
        lambda: lambda batch: [model.decode(batch)],
        _SLICE_SIZE,
    )
