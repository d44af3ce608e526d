"""Restore words obfuscated by leetspeak ("5tup1d"), spacing ("s t u p i d") or repetition ("stuuupid").

Obfuscation is modelled as a noisy channel. Each run of identical characters has a few candidate decodings with
associated costs, forming a lattice. The Viterbi algorithm finds the path with the lowest combined cost under the
channel and a character language model of the corpus. Leaving a character unchanged is always a candidate.
"""

import string
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    to_byte_buffer,
    chunk_strings,
    chunk_text_batches,
)
from tillhouse.llm.corpus import text_or_empty

# Maps each digit or symbol to the letters it commonly replaces.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
}
# Characters inserted between the letters of a spaced-out word.
SEPARATORS = " ._*-"

# Channel costs, as negative natural log probabilities.
_SUBSTITUTION_COST = 2.0
_REPETITION_COST = 2.0
_SEPARATOR_COST = 0.5
# The model treats a symbol as a word boundary, so the channel accounts for its rarity in a word: about 1 in 1000.
_LITERAL_SYMBOL_COST = 7.0

# The model predicts each symbol from the previous three within a word. Its alphabet is a word boundary marker,
# a-z, and one symbol for all non-ASCII characters.
_EDGE, _FOREIGN, _SYMBOLS, _ORDER = 0, 27, 28, 4
_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_CELLS = _SYMBOLS**_ORDER
_MIN_PROBABILITY = 1e-6

_LEET_CHARS = "".join(LEET_SUBSTITUTIONS)
_GLYPH_PATTERN = f"[a-z{_LEET_CHARS}]"
_NEXT_GLYPH_PATTERN = f"[{SEPARATORS}]{{1,3}}{_GLYPH_PATTERN}"
_TRIPLE_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = rf"[{_LEET_CHARS}][a-z]|[a-z][0-9@+]|[a-z]\$\$?(?:[^$]|$)"
# The first pattern is a vectorized line prefilter. The second finds the spans to decode within matching lines.
_CANDIDATE_LINE_PATTERN = rf"{_OBFUSCATION_PATTERN}|{_TRIPLE_LETTER_PATTERN}|(?:^|\PL){_GLYPH_PATTERN}(?:{_NEXT_GLYPH_PATTERN}){{2}}(?:\PL|$)"
_CANDIDATE_SPAN_PATTERN = regex.compile(
    rf"(?<![\pL{_LEET_CHARS}])(?:{_GLYPH_PATTERN}(?:{_NEXT_GLYPH_PATTERN}(?![\pL\d])){{2,}}"
    rf"|(?=[\pL{_LEET_CHARS}]*?(?:{_OBFUSCATION_PATTERN}|([a-z])\1\1))[\pL{_LEET_CHARS}]+)"
)
_SPAN_CACHE_SIZE = 100_000
_MAX_CACHED_SPAN_LENGTH = 64


def _code_to_symbol(code: int) -> int:
    return (
        _FOREIGN if code >= 0x80 else string.ascii_lowercase.find(chr(code).lower()) + 1
    )


_BYTE_TO_SYMBOL = np.array([_code_to_symbol(byte) for byte in range(256)], np.uint8)


class Deobfuscator:
    """Decodes obfuscated words using a character language model built from n-gram counts."""

    def __init__(self, counts: np.ndarray):
        self._costs = _smoothed_costs(counts)
        self._remembered: dict[str, str] = {}

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each candidate span with its most likely decoding."""
        split_texts = pc.split_pattern(pc.utf8_lower(texts), "\n")
        lines = split_texts.flatten()
        is_candidate = pc.match_substring_regex(lines, _CANDIDATE_LINE_PATTERN)
        restored = [
            _CANDIDATE_SPAN_PATTERN.sub(self._restore_span, line)
            for line in lines.filter(is_candidate).to_pylist()
        ]
        lines = pc.replace_with_mask(
            lines, is_candidate, pa.array(restored, lines.type)
        )
        return pc.binary_join(
            to_list_array(lines, split_texts.offsets), pa.scalar("\n", lines.type)
        )

    def _restore_span(self, match: "regex.Match") -> str:
        span = match[0]
        if span in self._remembered:
            return self._remembered[span]
        decoded = self._viterbi(span) if any(map(str.isalpha, span)) else span
        if (
            len(span) <= _MAX_CACHED_SPAN_LENGTH
            and len(self._remembered) < _SPAN_CACHE_SIZE
        ):
            self._remembered[span] = decoded
        return decoded

    def _viterbi(self, span: str) -> str:
        """Decode `span` by tracking the lowest-cost path to each n-gram context. Paths are stored as linked lists."""
        ngram_costs = memoryview(self._costs)
        states = {_EDGE: (0.0, None)}
        for candidates in _build_lattice(span):
            next_states = {}
            for text, symbols, channel_cost in candidates:
                for context, (cost, path) in states.items():
                    cost += channel_cost
                    for symbol in symbols:
                        ngram_index = context * _SYMBOLS + symbol
                        cost += ngram_costs[ngram_index]
                        context = _EDGE if symbol == _EDGE else ngram_index % _CONTEXTS
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = (cost, (text, path))
            states = next_states
        parts, path = [], states[_EDGE][1]
        while path:
            text, path = path
            parts.append(text)
        return "".join(reversed(parts))


def fit_deobfuscator(documents: DataFrame) -> Deobfuscator:
    """Fit a `Deobfuscator` on character n-gram counts. There are at most 28**4 counts, regardless of corpus size."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELLS, np.int64)
        for batch in chunk_text_batches(batches):
            counts += count_ngrams(batch["text"])
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition_ngrams, "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return Deobfuscator(
        np.bincount(totals["cell"].to_numpy(), totals["count"].to_numpy(), _CELLS)
    )


def deobfuscate_texts(documents: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add or overwrite the `restored_text` column. Null text produces an empty string."""

    @F.arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [deobfuscator.restore(chunk) for chunk in chunk_strings(texts)]
        )

    return documents.withColumn(
        "restored_text", restore(F.make_valid_utf8(text_or_empty()))
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    symbols = np.concatenate(
        [np.zeros(_ORDER - 1, np.uint8), _BYTE_TO_SYMBOL[data[data & 0xC0 != 0x80]]]
    )
    counts = np.zeros(_CELLS, np.int64)
    for start in range(0, len(symbols) - _ORDER + 1, SLICE_BYTES):
        counts += np.bincount(
            _ngram_indices(symbols[start : start + SLICE_BYTES + _ORDER - 1]),
            minlength=_CELLS,
        )
    # Consecutive boundary markers count as a single word boundary.
    counts[_EDGE] = 0
    return counts


def _ngram_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the n-gram index for each symbol with a full context. Words are left-padded with boundary markers."""
    indices = symbols[_ORDER - 1 :].astype(np.int32)
    in_word = np.ones(len(indices), bool)
    for lag in range(1, _ORDER):
        prev_symbols = symbols[_ORDER - 1 - lag : -lag]
        in_word &= prev_symbols != _EDGE
        indices += (prev_symbols * in_word) * np.int32(_SYMBOLS**lag)
    return indices


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute -log P(symbol | context) for every n-gram, using interpolated Witten-Bell smoothing."""
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
        num_successors = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + num_successors * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    costs = -np.log(np.maximum(probs, _MIN_PROBABILITY)).astype(np.float32).ravel()
    costs[_EDGE] = 0
    return costs


def _build_lattice(span: str) -> Iterator[list[tuple[str, list[int], float]]]:
    """Yield the `(text, symbols, cost)` candidates for each run of identical characters, then a word boundary."""
    for character, run in groupby(span):
        candidates = _candidate_decodings(character, sum(1 for _ in run))
        yield [
            (text, [_code_to_symbol(ord(letter)) for letter in text], cost)
            for text, cost in candidates.items()
        ]
    yield [("", [_EDGE], 0.0)]


def _candidate_decodings(character: str, run_length: int) -> dict[str, float]:
    if character in SEPARATORS:
        return {character * run_length: 0.0, "": _SEPARATOR_COST}
    is_leet = character in LEET_SUBSTITUTIONS
    candidates = {character * run_length: is_leet * run_length * _LITERAL_SYMBOL_COST}
    for letter in LEET_SUBSTITUTIONS.get(character, character):
        for repeats in range(1, min(run_length, 2) + 1):
            candidates[letter * repeats] = (
                is_leet * _SUBSTITUTION_COST + (repeats < run_length) * _REPETITION_COST
            )
    return candidates
