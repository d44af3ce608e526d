"""Count BPE tokens without materializing them.

Most pre-tokens in ordinary text are themselves vocabulary entries. That does not guarantee they encode to one
token, since the merge order may segment their bytes differently. Every vocabulary string is therefore encoded
once before the job starts. Those that yield a single token are counted by lookup, and only the rest are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import gather_and_sum
from tillhouse.llm.corpus import select_hashed_texts
from tillhouse.llm.pretokens import PreTokenizer
from tillhouse.llm.transducer import Transducer
from tillhouse.llm.vocabulary import Vocabulary, spelled_bytes


def find_single_token_strings(
    vocabulary: Vocabulary, transducer: Transducer
) -> pa.LargeBinaryArray:
    """Return the vocabulary strings that encode to exactly one token as standalone pre-tokens."""
    suffix = vocabulary.word_end
    strings = [
        spelled_bytes(token.removesuffix(suffix))
        for token in vocabulary.ids
        if token.endswith(suffix)
    ]
    candidates = pa.array(strings, pa.large_binary())
    return candidates.filter(pc.equal(transducer.encode(candidates).value_lengths(), 1))


class TokenCounter:
    """Counts the tokens in each text of a batch."""

    def __init__(self, vocabulary: Vocabulary):
        self._pre_tokenizer = PreTokenizer(vocabulary)
        self._transducer = Transducer(vocabulary)
        self._whole_tokens = find_single_token_strings(vocabulary, self._transducer)

    def count(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        for block in self._pre_tokenizer.blocks(texts):
            is_single_token = pc.is_in(block.pre_tokens, self._whole_tokens).to_numpy(
                zero_copy_only=False
            )
            needs_merging = ~is_single_token & (block.special_ids < 0)
            counts = np.ones(len(block.pre_tokens), np.int64)
            counts[needs_merging] = self._transducer.encode(
                block.pre_tokens.filter(needs_merging)
            ).value_lengths()
            totals += gather_and_sum(
                block.of_text, gather_and_sum(block.of_piece, counts)
            )
        return totals


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens)` for every row, including duplicates and null ids, without a shuffle.

    No special tokens are added; any that appear in the text count as one token each. Null or empty texts have no
    tokens, and long texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    counter = TokenCounter(vocabulary)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_counts = pc.binary_length(batch["text"]).cast(pa.int64())
            token_counts = counter.count(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_counts,
                    "n_tokens": token_counts,
                }
            )

    texts = select_hashed_texts(documents).select("doc_id", "text")
    return texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
