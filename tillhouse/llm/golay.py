"""Fuzzy hash keys based on the binary Golay code: 64-bit fingerprints within Hamming distance 3 share a key.

The (23, 12) code is perfect, so every 23-bit word decodes to one of 4096 codewords. Two words that differ by
one bit may decode differently, but decoding the neighbours of either yields the other's codeword. A segment's
*indices* are its own codeword plus any smaller codewords of its neighbours, about three in total.
Segments within Hamming distance 1 therefore share an index: the smaller of their two codewords.

A fingerprint has three segments. By the pigeonhole principle, three bit errors either leave one segment intact
and at most one error in another, or put one error in each. The keys are therefore every segment paired with every
index of another segment (33 bits or more), plus every combination of three indices (36 bits): about fifty keys.
"""

from itertools import combinations, permutations

import numpy as np

MAX_ERRORS = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# (bit offset, width) of each segment. Segments are zero-padded to a full word.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A word and its neighbours decode to either one or six distinct codewords.
_MAX_INDICES = 6


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute the remainders of `words` modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _errors_by_syndrome() -> np.ndarray:
    error_positions = (
        bits
        for weight in range(MAX_ERRORS + 1)
        for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return errors[np.argsort(_syndromes(errors))]


_ERRORS = _errors_by_syndrome()


def decode(words: np.ndarray) -> np.ndarray:
    """Decode each 23-bit word to its nearest codeword. A codeword's upper 12 bits are its index."""
    return words ^ _ERRORS[_syndromes(words)]


def _index_changes_by_syndrome() -> np.ndarray:
    """Build the XOR masks that map a word's upper bits to its own codeword index, then to those of its neighbours.

    The code is linear, so the masks depend only on the syndrome. A word below 2**11 is its own syndrome.
    """
    flip_masks = np.array([0, *(1 << bit for bit in range(_WORD_BITS))])
    decoded_indices = (
        decode(np.arange(1 << _CHECK_BITS)[:, None] ^ flip_masks) >> _CHECK_BITS
    )
    return np.array(
        [
            np.resize(list(dict.fromkeys(row)), _MAX_INDICES)
            for row in decoded_indices.tolist()
        ]
    )


_INDEX_CHANGES = _index_changes_by_syndrome()


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys for the int64 `fingerprints`, along with the position of each key's source fingerprint."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = [_indices(segment) for segment in segments]
    families = [
        (segments[exact], [indices[fuzzy]])
        for exact, fuzzy in permutations(range(len(segments)), 2)
    ]
    families.append((np.zeros_like(fingerprints), indices))

    all_keys, all_positions = [], []
    for family_id, (keys, index_tables) in enumerate(families):
        positions = np.arange(len(fingerprints))
        for index_table in index_tables:
            rows, columns = np.nonzero(index_table[positions] >= 0)
            positions = positions[rows]
            keys = keys[rows] << _INDEX_BITS | index_table[positions, columns]
        all_keys.append(keys * len(families) + family_id)
        all_positions.append(positions)
    return np.concatenate(all_keys), np.concatenate(all_positions)


def _indices(segments: np.ndarray) -> np.ndarray:
    """Return one row of codeword indices per segment, with -1 in unused slots."""
    candidates = (segments >> _CHECK_BITS)[:, None] ^ _INDEX_CHANGES[
        _syndromes(segments)
    ]
    nearest = candidates[:, :1]
    neighbours = candidates[:, 1:]
    return np.hstack([nearest, np.where(neighbours < nearest, neighbours, -1)])
