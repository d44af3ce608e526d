"""Pack tokenized documents into fixed-length training sequences using sum-of-squares bin packing.

Each task packs its partition in one pass. A histogram counts the open windows (bins) at each fill level, and
each document is placed to minimize the sum of the squared counts (Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing"). This keeps many gap sizes available, so later documents can fit exactly.

Windows still open at the end are flushed by splitting up the emptiest ones to fill the others.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import tuples_to_batches, batches_to_tuples
from tillhouse.llm.bpe import ID_TYPE, Encoder, encode_batches
from tillhouse.llm.corpus import select_hashed_texts
from tillhouse.llm.vocabulary import Vocabulary

_ID_BYTES = ID_TYPE.itemsize
_SEQUENCES_PER_TASK = 2**32
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "token_ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: End-of-document token id, appended to each document.
        tolerated_gap: Largest gap, in tokens, to leave as padding rather than fill with a document fragment.
        max_open_windows: Number of open windows at which a task flushes them all, to bound memory usage.
    """

    capacity: int
    end_id: int
    tolerated_gap: int = 8
    max_open_windows: int = 4096

    def __post_init__(self):
        if self.capacity < 1 or self.tolerated_gap < 0:
            raise ValueError(
                "A sequence holds at least one token, and a gap is never negative."
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            token_ids=self.token_ids[start * _ID_BYTES : stop * _ID_BYTES],
        )


class WindowPacker:
    """Tracks one task's partially filled windows. `place` and `close_all` yield the windows they close."""

    def __init__(self, config: PackingConfig):
        self._packing = config
        self._counts = np.zeros(config.capacity + 1, np.int32)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)
        self._open = 0

    def __len__(self) -> int:
        return self._open

    def best_level(self, length: int) -> int:
        """Return the best fill level for `length` more tokens. Ties go to the fullest; level 0 is a new window."""
        cost_delta = 2 * (self._counts[length:] - self._counts[:-length]) + 2
        # Empty and full windows are excluded from the sum of squares.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][self._counts[1:-length] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        level += piece.length
        if level == self._packing.capacity:
            yield window
        else:
            self._at_level[level].append(window)
            self._counts[level] += 1
            self._open += 1

    def close_all(self) -> Iterator[list[Piece]]:
        levels = np.repeat(np.arange(len(self._counts)), self._counts).tolist()
        windows = deque(self._take(level) for level in levels)
        while windows:
            fullest = windows.pop()
            gap = self._packing.capacity - sum(piece.length for piece in fullest)
            while windows and gap > self._packing.tolerated_gap:
                piece = windows[0].pop()
                if piece.length > gap:
                    windows[0].append(piece.part(gap, piece.length))
                elif not windows[0]:
                    windows.popleft()
                fullest.append(piece.part(0, gap))
                gap -= fullest[-1].length
            yield fullest

    def _take(self, level: int) -> list[Piece]:
        self._counts[level] -= 1
        self._open -= 1
        return self._at_level[level].pop()


def pack_windows(
    documents: Iterable[tuple[int | None, bytes]], config: PackingConfig
) -> Iterator[list[Piece]]:
    """Pack a stream of `(doc_id, token_ids)`, splitting long documents into full windows followed by a remainder."""
    packer = WindowPacker(config)
    end_token = config.end_id.to_bytes(_ID_BYTES, "little")
    for doc_id, token_ids in documents:
        document = Piece(
            doc_id, len(token_ids) // _ID_BYTES + 1, 0, token_ids + end_token
        )
        for start in range(0, document.length, config.capacity):
            yield from packer.place(document.part(start, start + config.capacity))
        if len(packer) >= config.max_open_windows:
            yield from packer.close_all()
    yield from packer.close_all()


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, config: PackingConfig
) -> DataFrame:
    """Tokenize and pack documents into `(doc_id, start, length, doc_tokens, sequence_id, offset, token_ids)` pieces.

    Each token belongs to exactly one piece, and the pieces of a sequence are contiguous from offset 0. Null or
    empty text produces only the end token. Duplicate rows and rows with a null `doc_id` are packed normally.
    Other columns are ignored, and empty input returns no rows. Sequence ids are unique but not consecutive.

    No shuffle is needed. Rows are sorted within partitions so that a retried task produces the same sequences.
    """
    encoder = Encoder(vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        windows = pack_windows(
            batches_to_tuples(encode_batches(batches, encoder)), config
        )
        for window_id, window in enumerate(windows):
            offset = 0
            for piece in window:
                yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, window_id, offset, piece.token_ids
                offset += piece.length

    texts = (
        select_hashed_texts(documents)
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", "text")
    )
    packed = texts.mapInArrow(
        lambda batches: tuples_to_batches(pack_partition(batches), _PIECES_SCHEMA),
        from_arrow_schema(_PIECES_SCHEMA),
    )
    partition_id = F.spark_partition_id().cast("bigint")
    return packed.withColumn(
        "sequence_id", partition_id * _SEQUENCES_PER_TASK + F.col("sequence_id")
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into `(sequence_id, n_tokens, piece_offsets, token_ids)` rows.

    Each sequence is padded to `config.capacity` unless its length is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("piece_offsets"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY `offset`)").alias(
            "token_ids"
        ),
    )
    padded = F.rpad(
        "token_ids",
        config.capacity * _ID_BYTES,
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.withColumn(
        "token_ids",
        F.when(F.bit_count("n_tokens") == 1, F.col("token_ids")).otherwise(padded),
    )
