"""BPE encoding and decoding that exactly matches the `tokenizers` library.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers, which a data loader can map
without copying. No special tokens are added, but any that appear literally in the text are recognised.
"""

import codecs
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    SLICE_BYTES,
    as_bytes,
    gather_and_concat,
    from_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffer,
    iter_chunk_slices,
)
from tillhouse.llm.corpus import select_hashed_texts
from tillhouse.llm.pretokens import BLOCK_BYTES, Block, PreTokenizer
from tillhouse.llm.transducer import Transducer
from tillhouse.llm.vocabulary import Vocabulary, spelled_bytes

ID_TYPE = np.dtype("<u4")

_IDS_PER_STEP = 2**16


class Encoder:
    """Streams texts through the pre-tokenizer and transducer, keeping only the output and one block in memory."""

    def __init__(self, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES):
        self._pre_tokenizer = PreTokenizer(vocabulary, block_bytes)
        self._transducer = Transducer(vocabulary)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as packed token ids."""
        packed_ids = bytearray()
        lengths = np.zeros(len(texts), np.int64)
        for block in self._pre_tokenizer.blocks(texts):
            ids = gather_and_concat(
                block.of_text,
                gather_and_concat(block.of_piece, self._encode_pre_tokens(block)),
            )
            packed_ids.extend(ids.values.to_numpy().astype(ID_TYPE))
            lengths += np.diff(ids.offsets.to_numpy())
        return from_byte_buffer(
            np.frombuffer(packed_ids, np.uint8),
            lengths_to_offsets(lengths * ID_TYPE.itemsize),
        )

    def _encode_pre_tokens(self, block: Block) -> pa.LargeListArray:
        is_special = block.special_ids >= 0
        regular_ids = self._transducer.encode(block.pre_tokens.filter(~is_special))
        special_ids = to_list_array(
            block.special_ids[is_special], np.arange(is_special.sum() + 1)
        )
        indices = (
            np.where(
                is_special,
                len(regular_ids) + np.cumsum(is_special),
                np.cumsum(~is_special),
            )
            - 1
        )
        return pa.concat_arrays([regular_ids, special_ids]).take(indices)


class Decoder:
    """Incrementally decodes token ids to text, buffering only the bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._separator = b"" if vocabulary.decodes_to_bytes else b" "
        to_bytes = spelled_bytes if vocabulary.decodes_to_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode()
            for token, token_id in vocabulary.special_ids.items()
        }
        # The lookup table ends with an empty sentinel entry for out-of-range ids.
        table = [
            self._separator + id_to_bytes[i] if i in id_to_bytes else b""
            for i in range(max(id_to_bytes) + 2)
        ]
        self._bytes = pa.array(table, pa.large_binary())

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the text completed by each chunk of ids. Unknown ids are skipped and invalid bytes become U+FFFD."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        skip_bytes = len(self._separator)
        for ids in chunks:
            data, _ = to_byte_buffer(
                self._bytes.take(np.minimum(ids, len(self._bytes) - 1))
            )
            yield utf8_decoder.decode(data[skip_bytes:].tobytes())
            skip_bytes = max(skip_bytes - len(data), 0)
        yield utf8_decoder.decode(b"", final=True)

    def decode(self, packed_ids: bytes) -> str:
        ids = np.frombuffer(packed_ids, ID_TYPE)
        return "".join(
            self.stream(
                ids[start : start + _IDS_PER_STEP]
                for start in range(0, len(ids), _IDS_PER_STEP)
            )
        )


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `(doc_id, token_ids)` for every row, including duplicates and null ids, without a shuffle.

    Null or empty text produces no tokens, and long text is never truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    encoder = Encoder(vocabulary)
    texts = select_hashed_texts(documents).select("doc_id", "text")
    return texts.mapInArrow(
        lambda batches: encode_batches(batches, encoder),
        "doc_id bigint, token_ids binary",
    )


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `(doc_id, token_ids, text)` for every row of `encoded`. Null `token_ids` decode to an empty string."""
    decoder = Decoder(vocabulary)
    ids = encoded.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("token_ids", F.lit(b"")).alias("token_ids"),
    )
    return ids.mapInArrow(
        lambda batches: _decode_batches(batches, decoder),
        ids.schema.toDDL() + ", text string",
    )


def round_trip_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single `mapInArrow` pass. Equivalent to `encode_texts` followed by `decode_texts`."""
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)
    return (
        select_hashed_texts(documents)
        .select("doc_id", "text")
        .mapInArrow(
            lambda batches: _decode_batches(encode_batches(batches, encoder), decoder),
            "doc_id bigint, token_ids binary, text string",
        )
    )


def encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    """Encode batches of `(doc_id, text)` into size-bounded batches of `(doc_id, token_ids)`."""
    for batch in batches:
        ids = encoder.encode(batch["text"])
        for span in iter_chunk_slices(to_byte_buffer(ids)[1], SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][span], "token_ids": ids[span]}
            )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], decoder: Decoder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in iter_chunk_slices(
            to_byte_buffer(batch["token_ids"])[1], SLICE_BYTES
        ):
            texts = list(map(decoder.decode, as_bytes(batch["token_ids"][span])))
            yield batch[span].append_column("text", pa.array(texts, pa.string()))
