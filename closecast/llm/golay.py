"""Locality-sensitive hashing (LSH) keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and its one-bit neighbours yields one or six codewords, and any two words within distance 2 share at least one.

Each fingerprint is split into three segments. If two fingerprints differ in at most three bits, then either

* some segment is equal and the next, cyclically, differs in at most two bits, or
* every segment differs in exactly one bit.

Keys are generated for both cases, so such fingerprints always share a key. Every key constrains at least 33 bits.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75
# Bit offset and width of each segment.
_SEGMENTS = (0, 22), (22, 21), (43, 21)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks for its nearest codeword and five alternatives, or -1 if there are none."""
    bits = [1 << bit for bit in range(_LENGTH)]
    errors = np.array(
        [sum(flipped) for weight in range(4) for flipped in combinations(bits, weight)]
    )
    nearest = errors[np.argsort(_compute_syndromes(errors))]
    neighbour_masks = nearest[_compute_syndromes(nearest[:, None] ^ bits)] ^ bits
    alternatives = [
        sorted(set(row) - {mask})
        for mask, row in zip(nearest.tolist(), neighbour_masks.tolist())
    ]
    return np.column_stack([nearest, [row or [-1] * 5 for row in alternatives]])


_CORRECTIONS = _build_correction_table()


def find_nearby_codewords(
    words: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return six codeword indices per word, and masks of those needed to match all words at distance 1 and 2.

    If two words at distance 1 decode differently, their codewords are at distance 7, one with odd weight and one with
    even weight. Only the word with the odd-weight codeword therefore needs to probe its alternatives.
    """
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    codewords = words[:, None] ^ corrections
    radius2_mask = corrections >= 0
    radius1_mask = radius2_mask & (
        (np.arange(6) == 0) | (np.bitwise_count(codewords[:, :1]) % 2 == 1)
    )
    return codewords >> _CHECK_BITS, radius1_mask, radius2_mask


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of LSH keys and their int64 fingerprints, with about 47 keys per fingerprint."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    decoded = [find_nearby_codewords(segment) for segment in segments]
    tables = [
        (exact_segment[:, None] << _INDEX_BITS | indices, radius2_mask)
        for exact_segment, (indices, _, radius2_mask) in zip(
            segments, decoded[1:] + decoded[:1]
        )
    ]
    keys, mask = np.zeros((len(fingerprints), 1), np.int64), np.ones(
        (len(fingerprints), 1), bool
    )
    for indices, radius1_mask, _ in decoded:
        shape = len(fingerprints), 6 * keys.shape[1]
        keys = (keys[:, :, None] << _INDEX_BITS | indices[:, None, :]).reshape(shape)
        mask = (mask[:, :, None] & radius1_mask[:, None, :]).reshape(shape)
    tables.append((keys, mask))
    return (
        np.concatenate(
            [keys[mask] << 2 | table_id for table_id, (keys, mask) in enumerate(tables)]
        ),
        np.concatenate(
            [np.repeat(fingerprints, mask.sum(axis=1)) for _, mask in tables]
        ),
    )
