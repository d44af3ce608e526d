"""Byte-pair encoding (BPE) as a transducer with bounded lookahead.

Later bytes can change earlier tokens, but only through a chain of merges of increasing rank, so the merge list
bounds how far back a change propagates (Berglund and van der Merwe, "Formalizing BPE Tokenization"). The transducer
buffers one window of a word. It applies the merges, emits the tokens that end at least the lookahead distance
before the end of the window, and advances. At the end of the word, all remaining tokens are stable.

Words are processed in batches, so each step takes only a few vectorized array operations.
"""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_byte_buffer,
    chunk_strings,
)
from tillhouse.llm.vocabulary import BYTE_TO_UNICODE, UnsupportedTokenizer, Vocabulary

# Size in bytes of each batch of words that is encoded together.
_BYTES_PER_BATCH = 2**18
# Windows up to this width are merged as matrix rows, at a cost quadratic in the width. Wider ones use a heap.
_MATRIX_WIDTH = 40
# Sentinel for a symbol that has been merged into its neighbour.
_REMOVED_TOKEN = -1


def required_lookahead(vocabulary: Vocabulary) -> int:
    """Return a lookahead, in bytes, beyond which further input cannot change a token.

    Consider truncating a word and applying the merges in order. `max_distance[token]` is how far before the
    truncation point that token can start when it is the first unstable one. Each merge propagates instability
    from its right token to its left.
    """
    max_distance, used_tokens = {}, set()
    for left, right in vocabulary.merges:
        merged = left + right
        if merged in used_tokens:
            raise UnsupportedTokenizer(
                f"The token {merged!r} is made after a merge that uses it."
            )
        used_tokens.update((left, right))
        max_distance[left] = max(
            max_distance.get(left, 0), max_distance.get(right, 0) + len(left)
        )
        max_distance[merged] = max(max_distance.get(merged, 0), max_distance[left])
    return max(max_distance.values(), default=0)


class Transducer:
    """Encodes pre-tokens as token ids, buffering at most `window` bytes of each."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self._inner_symbols = np.array([ids[byte] for byte in BYTE_TO_UNICODE])
        self._last_symbols = np.array(
            [ids[byte + vocabulary.word_end] for byte in BYTE_TO_UNICODE]
        )
        self._id_count = max(ids.values()) + 1
        self._pairs = pd.Index(
            [
                ids[left] * self._id_count + ids[right]
                for left, right in vocabulary.merges
            ]
        )
        self._merged = np.array(
            [ids[left + right] for left, right in vocabulary.merges], np.int64
        )
        self._byte_counts = np.ones(self._id_count, np.int64)
        for left, right in vocabulary.merges:
            self._byte_counts[ids[left + right]] = (
                self._byte_counts[ids[left]] + self._byte_counts[ids[right]]
            )
        self.lookahead = required_lookahead(vocabulary)
        self.window = 4 * self.lookahead + int(self._byte_counts.max())

    def encode(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each word. Words are given as bytes."""
        return pa.concat_arrays(
            [
                self._transduce(*to_byte_buffer(chunk))
                for chunk in chunk_strings(words, _BYTES_PER_BATCH)
            ]
        )

    def _transduce(self, data: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
        positions, ends = offsets[:-1].copy(), offsets[1:]
        token_chunks = [np.empty(0, np.int32)]
        word_index_chunks = [np.empty(0, np.int32)]
        while len(active_words := np.flatnonzero(positions < ends)):
            remaining_bytes = ends[active_words] - positions[active_words]
            is_last_window = remaining_bytes <= self.window
            bounds = lengths_to_offsets(np.minimum(remaining_bytes, self.window))
            parent_indices = np.repeat(np.arange(len(active_words)), np.diff(bounds))
            symbols = self._inner_symbols[
                data[
                    np.arange(bounds[-1])
                    + (positions[active_words] - bounds[:-1])[parent_indices]
                ]
            ]
            symbols[bounds[1:][is_last_window] - 1] = self._last_symbols[
                data[ends[active_words][is_last_window] - 1]
            ]

            self._merge_windows(symbols, bounds)
            tokens = symbols[symbols != _REMOVED_TOKEN]
            parent_indices = parent_indices[symbols != _REMOVED_TOKEN]
            sizes = self._byte_counts[tokens]
            is_stable = is_last_window[parent_indices] | (
                bounds[1:][parent_indices] - np.cumsum(sizes) >= self.lookahead
            )
            token_chunks.append(tokens[is_stable].astype(np.int32))
            word_index_chunks.append(
                active_words[parent_indices[is_stable]].astype(np.int32)
            )
            np.add.at(positions, word_index_chunks[-1], sizes[is_stable])
        tokens = np.concatenate(token_chunks)
        parent_indices = np.concatenate(word_index_chunks)
        return to_list_array(
            tokens[np.argsort(parent_indices, kind="stable")],
            lengths_to_offsets(np.bincount(parent_indices, minlength=len(ends))),
        )

    def _merge_windows(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        """Merge the leftmost lowest-rank pair in each window until no merges apply. Modifies `symbols` in place."""
        starts, widths = bounds[:-1], np.diff(bounds)
        is_wide = widths > _MATRIX_WIDTH
        self._merge_as_matrix(symbols, starts[~is_wide], widths[~is_wide])
        for start, stop in zip(starts[is_wide], bounds[1:][is_wide], strict=True):
            symbols[start:stop] = self._merge_by_heap(symbols[start:stop].tolist())

    def _merge_as_matrix(
        self, symbols: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> None:
        """Merge windows in batches of decreasing width. Each merge shrinks a window by one, into the next batch."""
        active_starts = np.empty(0, np.int64)
        for width in range(widths.max(initial=0), 1, -1):
            active_starts = np.concatenate([active_starts, starts[widths == width]])
            columns = np.arange(width)
            rows = symbols[active_starts[:, None] + columns]
            pairs = rows[:, :-1] * self._id_count + rows[:, 1:]
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Pairs with no merge have rank -1, which sorts last when viewed as unsigned.
            positions = ranks.view(np.uintp).argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), positions]
            active_starts, rows, positions, min_ranks = (
                values[min_ranks >= 0]
                for values in (active_starts, rows, positions, min_ranks)
            )
            merged_rows = np.where(
                columns[:-1] < positions[:, None], rows[:, :-1], rows[:, 1:]
            )
            merged_rows[np.arange(len(rows)), positions] = self._merged[min_ranks]
            symbols[active_starts[:, None] + columns[:-1]] = merged_rows
            symbols[active_starts + width - 1] = _REMOVED_TOKEN

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols)))
        heap = []

        def find_merge(left: int) -> tuple[int, int] | None:
            has_pair = left >= 0 and next_index[left] < len(symbols)
            return (
                self._merges.get((symbols[left], symbols[next_index[left]]))
                if has_pair
                else None
            )

        def enqueue_merge(left: int) -> None:
            if merge := find_merge(left):
                heapq.heappush(heap, (merge, left))

        for left in range(len(symbols)):
            enqueue_merge(left)
        while heap:
            merge, left = heapq.heappop(heap)
            if merge == find_merge(left):
                right = next_index[left]
                symbols[left], symbols[right] = merge[1], _REMOVED_TOKEN
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                enqueue_merge(prev_index[left])
                enqueue_merge(left)
        return symbols

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each mergeable pair of token ids to its merge rank and merged token id."""
        pairs = (divmod(pair, self._id_count) for pair in self._pairs.tolist())
        return dict(zip(pairs, enumerate(self._merged.tolist()), strict=True))
