"""Blocked Bloom filters over 64-bit hashes.

A filter is an array of 64-bit words whose length is a power of two. The low bits of a hash select a word,
and the hash sets four bits in it. ORing the two halves of a filter therefore produces a smaller filter
without introducing false negatives.
"""

from collections.abc import Mapping

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

# This load factor gives a false positive rate of about 1 in 200.
HASHES_PER_WORD = 4

# Fibonacci hashing: 2**64 divided by the golden ratio. The product's high bits depend on every bit of the hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ShardedFilter = tuple[np.ndarray, np.ndarray]


def empty_filter(size_in_bytes: int) -> np.ndarray:
    return np.zeros(_floor_power_of_two(size_in_bytes // 8), np.uint64)


def insert(words: np.ndarray, hashes: np.ndarray) -> None:
    np.bitwise_or.at(words, _word_indices(hashes, len(words)), _bit_masks(hashes))


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = _bit_masks(hashes)
    return words[_word_indices(hashes, len(words))] & masks == masks


def fold(words: np.ndarray, max_words: int) -> np.ndarray:
    """Shrink a filter to at most `max_words` words (minimum one) without introducing false negatives."""
    while len(words) > max(max_words, 1):
        words = words[: len(words) // 2] | words[len(words) // 2 :]
    return words


def get_shard_ids(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> 32).astype(np.int64) % shards


def concat_shards(filters: Mapping[int, bytes], shards: int) -> ShardedFilter:
    """Concatenate per-shard filters and return the words and shard offsets. Missing shards are treated as empty."""
    parts = [
        np.frombuffer(filters.get(shard, bytes(8)), np.uint64)
        for shard in range(shards)
    ]
    return np.concatenate(parts), lengths_to_offsets(
        np.array([len(part) for part in parts])
    )


def sharded_might_contain(
    sharded_filter: ShardedFilter, hashes: np.ndarray
) -> np.ndarray:
    words, offsets = sharded_filter
    shard = get_shard_ids(hashes, len(offsets) - 1)
    masks = _bit_masks(hashes)
    return (
        words[
            offsets[shard] + _word_indices(hashes, offsets[shard + 1] - offsets[shard])
        ]
        & masks
        == masks
    )


def _word_indices(hashes: np.ndarray, num_words: int | np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (num_words - 1)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _HASH_MULTIPLIER
    return np.bitwise_or.reduce(
        [np.uint64(1) << (mixed >> shift & 63) for shift in (40, 46, 52, 58)]
    )


def _floor_power_of_two(limit: int) -> int:
    return 1 << max(limit.bit_length() - 1, 0)
