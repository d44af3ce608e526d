"""Split texts into pre-tokens, the word-level units within which BPE merges are applied.

Words repeat across a corpus, so texts are first split into *pieces* at guaranteed pre-token boundaries, and
each distinct piece is processed once per block. A piece of plain letters takes a fast path as a single
pre-token. All others go through the tokenizer's own normalizer and regex, so the result matches its Unicode
tables exactly. That path uses hundreds of bytes per character, so number lists, hex dumps and Chinese text
are also split, even when they contain no spaces.
"""

import json
import re
import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import from_byte_buffer, to_list_array, to_byte_buffer
from tillhouse.llm.vocabulary import Vocabulary, spelled_bytes

BLOCK_BYTES = 12 * 2**20

# Prefix that marks a pre-token as a special token. This byte never occurs in valid UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# End of the Latin, Greek and Cyrillic code point ranges, whose letters never combine with adjacent letters.
_SIMPLE_SCRIPTS_END = 0x530
# Inclusive ranges for hiragana, katakana and common ideographs, and CJK clause-ending punctuation.
# Each character is three bytes in UTF-8.
_CJK_LETTER_RANGES = [("\u3041", "\u3093"), ("\u30a1", "\u30f3"), ("\u4e00", "\u9fa5")]
_CJK_PUNCTUATION = "、。，；：！？"


class Block(NamedTuple):
    """Dictionary-encoded pre-tokens for a contiguous byte range of a batch of texts.

    Attributes:
        pre_tokens: The distinct pre-tokens, as bytes.
        special_ids: The special token id of each pre-token, or -1 if it is not a special token.
        of_piece: For each distinct piece, its indices into `pre_tokens`.
        of_text: For each text in the batch, the indices into `of_piece` of its pieces in this block.
    """

    pre_tokens: pa.LargeBinaryArray
    special_ids: np.ndarray
    of_piece: pa.LargeListArray
    of_text: pa.LargeListArray


class PreTokenizer:
    """Runs the steps that precede BPE merging: special token matching, normalization and splitting."""

    def __init__(self, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES):
        self._block_bytes = block_bytes
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._rules = Tokenizer.from_str(
            json.dumps({**vocabulary.text_rules, "model": empty_model})
        )

        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._marked_specials = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in special_tokens],
            pa.large_binary(),
        )
        self._special_ids = np.array(
            [*(vocabulary.special_ids[token] for token in special_tokens), -1], np.int32
        )

        special_lead_bytes = {token.encode()[0] for token in special_tokens}
        self._is_space = _byte_lookup_table(string.whitespace.encode())
        self._splits_between = self._splitting_pairs(special_tokens)
        self._clause_marks = [
            _utf8_to_int(char)
            for char in _CJK_PUNCTUATION
            if char not in "".join(special_tokens)
        ]
        self._ends_space = _byte_lookup_table(
            set(range(0x21, 0x100))
            - set(_UNICODE_SPACE_LEAD_BYTES)
            - special_lead_bytes
        )

        [probe] = self._by_own_rules(" A")
        self._keeps_space = probe.startswith(b" ")
        self._folds_case = probe.endswith(b"a")
        self._plain_piece = f"^ ?[{self._plain_letters()}]+$"

    def blocks(self, texts: pa.Array) -> Iterator[Block]:
        """Pre-tokenize `texts` one block at a time. Each block ends at a safe split point, possibly mid-text."""
        data, offsets = to_byte_buffer(texts)
        start, window_size = 0, self._block_bytes
        while start < len(data):
            window = data[start : start + window_size]
            text_offsets = np.clip(offsets - start, 0, len(window))
            boundaries = self._sure_cuts(window, text_offsets)
            if start + window_size < len(data):
                boundaries = boundaries[:-1]
            if len(boundaries) == 1:
                window_size *= 2
                continue
            pieces = from_byte_buffer(window, boundaries).dictionary_encode()
            pieces_by_text = to_list_array(
                pieces.indices,
                np.searchsorted(boundaries, np.minimum(text_offsets, boundaries[-1])),
            )
            yield Block(*self._split_pieces(pieces.dictionary), pieces_by_text)
            start = start + boundaries[-1]
            window_size = self._block_bytes

    def _sure_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which `data` can be split without changing its tokenization.

        These are text boundaries, the ends of words and numbers, and the position before the last character of
        a whitespace run. The position after that character is also included unless it is a space (U+0020).
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_last_space = (
            self._is_space[prev_bytes]
            & self._ends_space[next_bytes]
            & ~is_boundary[1:-1]
        )
        is_boundary[:-2] |= is_last_space
        is_boundary[1:-1] |= (
            is_last_space & (prev_bytes != ord(" "))
            | self._splits_between[prev_bytes, next_bytes]
        )
        is_boundary[self._clause_ends(data)] = True
        return np.flatnonzero(is_boundary)

    def _splitting_pairs(self, special_tokens: list[str]) -> np.ndarray:
        """Build a lookup table of byte pairs that start with an ASCII letter or digit and never share a token."""
        letters = _byte_lookup_table(string.ascii_letters.encode())
        digits = _byte_lookup_table(string.digits.encode())
        punctuation = _byte_lookup_table(string.punctuation.encode())
        is_boundary = np.outer(letters, digits | punctuation) | np.outer(
            digits, letters | punctuation
        )
        if self._by_own_rules("12") == [b"1", b"2"]:
            is_boundary |= np.outer(digits, digits)
        for token in special_tokens:
            for pair in pairwise(token.encode()):
                is_boundary[pair] = False
        return is_boundary

    def _clause_ends(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets of clause-ending punctuation that directly follows a CJK letter."""

        def read_uint24(offsets: np.ndarray) -> np.ndarray:
            return (
                data[offsets].astype(np.int32) << 16
                | data[offsets + 1].astype(np.int32) << 8
                | data[offsets + 2]
            )

        lead_offsets = np.flatnonzero(data[3:-2] >= 0xE0) + 3
        punctuation_offsets = lead_offsets[
            np.isin(read_uint24(lead_offsets), self._clause_marks)
        ]
        prev_chars = read_uint24(punctuation_offsets - 3)
        in_script = [
            (_utf8_to_int(first) <= prev_chars) & (prev_chars <= _utf8_to_int(last))
            for first, last in _CJK_LETTER_RANGES
        ]
        return punctuation_offsets[np.any(in_script, axis=0)]

    def _split_pieces(
        self, pieces: pa.LargeBinaryArray
    ) -> tuple[pa.Array, np.ndarray, pa.LargeListArray]:
        strings = pieces.view(pa.large_string())
        is_plain = pc.match_substring_regex(strings, self._plain_piece).to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        fallback_indices = np.flatnonzero(~is_plain)
        plain_tokens = to_list_array(
            self._as_plain(strings.take(plain_indices)),
            np.arange(len(plain_indices) + 1),
        )
        fallback_tokens = [
            self._by_own_rules(piece.decode(errors="replace"))
            for piece in pieces.take(fallback_indices).to_pylist()
        ]
        pre_tokens = pa.concat_arrays(
            [plain_tokens, pa.array(fallback_tokens, plain_tokens.type)]
        )
        pre_tokens = pre_tokens.take(
            np.argsort(np.concatenate([plain_indices, fallback_indices]), kind="stable")
        )

        encoded = pre_tokens.values.dictionary_encode()
        special_indices = (
            pc.index_in(encoded.dictionary, self._marked_specials)
            .fill_null(-1)
            .to_numpy()
        )
        return (
            encoded.dictionary,
            self._special_ids[special_indices],
            to_list_array(encoded.indices, pre_tokens.offsets),
        )

    def _as_plain(self, pieces: pa.Array) -> pa.LargeBinaryArray:
        pieces = pieces if self._keeps_space else pc.ascii_ltrim(pieces, " ")
        return (pc.utf8_lower(pieces) if self._folds_case else pieces).cast(
            pa.large_binary()
        )

    def _by_own_rules(self, piece: str) -> list[bytes]:
        normalizer = self._rules.normalizer
        pre_tokenizer = self._rules.pre_tokenizer
        pre_tokens = []
        for i, part in enumerate(self._special_pattern.split(piece)):
            if i % 2:
                pre_tokens.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = (
                    part if normalizer is None else normalizer.normalize_str(part)
                )
                pre_tokens.extend(
                    spelled_bytes(token)
                    for token, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
        return pre_tokens

    def _plain_letters(self) -> str:
        """Return the letters for which the `_as_plain` fast path matches the tokenizer's output."""
        letters = list(filter(str.isalpha, map(chr, range(_SIMPLE_SCRIPTS_END))))
        probes = [f" {letter}a{letter}" for letter in letters]
        results = zip(
            letters, probes, self._as_plain(pa.array(probes)).to_pylist(), strict=True
        )
        return "".join(
            letter
            for letter, probe, plain_token in results
            if self._by_own_rules(probe) == [plain_token]
        )


def _utf8_to_int(character: str) -> int:
    """Return a character's UTF-8 bytes as a single integer, preserving code point order."""
    return int.from_bytes(character.encode())


def _byte_lookup_table(byte_values: bytes | set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
