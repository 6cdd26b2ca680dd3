"""Canonical, length-limited Huffman codes over token ids."""

import numpy as np

# The decoder uses a lookup table of 2 ** length entries and reads each code from a byte-aligned 32-bit window.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal length-limited code lengths using package-merge (Larmore and Hirschberg). Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of {max_length} bits, of {MAX_CODE_LENGTH} allowed"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    merged, leaf_masks = leaves[:0], []
    for _ in range(max_length):
        weights = np.r_[leaves, merged[:-1:2] + merged[1::2]]
        order = np.argsort(weights, kind="stable")
        merged = weights[order]
        leaf_masks.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given code lengths. Codes are ordered by length, then id, and written MSB first.

    Checkpoints record the bit offset of every ``interval``-th id. Decoding can start at any checkpoint and is
    vectorised across checkpoints.
    """

    def __init__(self, lengths: np.ndarray, interval: int):
        self.lengths = np.asarray(lengths, np.uint8)
        self.interval = interval
        self.width = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        sorted_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        spans = 1 << self.width - self.lengths[sorted_ids].astype(np.int64)
        self._left_aligned = np.zeros(len(self.lengths), np.uint64)
        self._left_aligned[sorted_ids] = (np.cumsum(spans) - spans).astype(
            np.uint64
        ) << np.uint64(64 - self.width)
        self._id_table = np.resize(
            np.repeat(sorted_ids.astype(np.int32), spans), 1 << self.width
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty id array and return the bitstream, padded to 32-bit words, and its checkpoints."""
        lengths = self.lengths[ids]
        bit_offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        word_indices = bit_offsets >> np.uint64(5)
        # Shift each code into a 64-bit window starting at its word; the low 32 bits overflow into the next word.
        shifted = self._left_aligned[ids] >> (bit_offsets & np.uint64(31))
        windows = np.bitwise_or.reduceat(
            shifted, np.r_[0, np.flatnonzero(word_indices[1:] != word_indices[:-1]) + 1]
        )
        words = np.zeros(len(windows) + 1, np.uint32)
        words[:-1] = windows >> np.uint64(32)
        words[1:] |= windows.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[:: self.interval].astype(
            np.int64
        )

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode the first ``count`` ids from a range of consecutive checkpoints."""
        windows = np.ndarray(
            len(bitstream) + 1, ">u4", bitstream + bytes(4), strides=1
        ).astype(np.int64)
        bit_offsets = np.array(checkpoints, np.int64)
        ids = np.empty((min(self.interval, count), len(bit_offsets)), np.int32)
        for step_ids in ids:
            lookahead = windows.take(
                bit_offsets >> 3, mode="clip"
            ) >> 32 - self.width - (bit_offsets & 7)
            step_ids[:] = self._id_table.take(lookahead & (1 << self.width) - 1)
            bit_offsets += self.lengths.take(step_ids)
        return ids.T.ravel()[:count]
