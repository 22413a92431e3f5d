"""Fuzzy hashing with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords,
whose index is the word's hash. A word and its 23 neighbours decode to at most six indices, and two
words at Hamming distance 2 share a neighbour, and therefore an index. See Berkovich and
El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing" (2000).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS = 23, 11

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    remainders = words.astype(np.int64)
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        remainders ^= (remainders >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return remainders


def _build_syndrome_table() -> np.ndarray:
    patterns_by_weight = (combinations(range(WORD_BITS), weight) for weight in range(4))
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for patterns in patterns_by_weight
            for bits in patterns
        ]
    )
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codeword_indices(
    words: np.ndarray, n_bits: int = WORD_BITS
) -> np.ndarray:
    """Return a row of codeword indices per word: its own, then one per single-bit flip in its lowest ``n_bits``."""
    flip_masks = np.append(0, 1 << np.arange(n_bits))
    errors = _SYNDROME_TABLE[
        _compute_syndromes(words)[:, None] ^ _compute_syndromes(flip_masks)
    ]
    return (words[:, None] ^ flip_masks ^ errors) >> CHECK_BITS
