import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    reference_token_ids,
    library,
    edge_case_rows,
    packed,
    read_texts_by_id,
)
from tests.support import collect_dicts
from tillhouse.llm.packing import (
    WindowPacker,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_windows,
    pack_documents,
)
from tillhouse.llm.queries import TRAINING_TOKENIZER, sequence_packing
from tillhouse.llm.vocabulary import load_vocabulary


def sequence_lengths(pieces: list[dict]) -> dict[int, int]:
    """Return the length of each sequence, asserting that its pieces are non-empty and contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return lengths


def test_each_placement_minimises_sum_of_squares():
    capacity, rng, level_counts = 12, random.Random(9), Counter()
    packer = WindowPacker(PackingConfig(capacity, end_id=2))

    def simulate_placement(level: int, length: int) -> Counter:
        updated_counts = level_counts + Counter([level + length]) - Counter([level])
        return Counter(
            {fill: count for fill, count in updated_counts.items() if fill < capacity}
        )

    for length in rng.choices(range(1, capacity + 1), k=2000):
        candidate_levels = [
            level for level in (0, *level_counts) if level + length <= capacity
        ]
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        closed_windows = list(packer.place(Piece(1, length, 0, packed([7] * length))))
        level_counts = simulate_placement(best_level, length)
        assert (len(closed_windows), len(packer)) == (
            best_level + length == capacity,
            level_counts.total(),
        )


def test_limits_padding_and_open_windows_when_documents_exceed_half_capacity():
    consumed_ids = []
    stream = (consumed_ids.append(n) or (n, packed([7] * 59)) for n in range(1000))
    windows = pack_windows(
        stream, PackingConfig(100, end_id=2, tolerated_gap=0, max_open_windows=50)
    )
    first_window = next(windows)
    assert len(consumed_ids) == 50
    assert [
        sum(piece.length for piece in window) for window in (first_window, *windows)
    ] == [100] * 600


def test_sequence_packing_places_each_token_once_with_bounded_padding(spark, data_root):
    folder = data_root / "sf0.001"
    tokenizer = library(TRAINING_TOKENIZER)
    token_ids_by_doc = {
        doc_id: [*reference_token_ids(tokenizer, text), 2]
        for doc_id, text in read_texts_by_id(folder).items()
    }
    pieces = collect_dicts(sequence_packing(spark, str(folder)))
    doc_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = (
            token_ids_by_doc[piece["doc_id"]],
            doc_offsets[piece["doc_id"]],
        )
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(
            packed(token_ids[start : start + piece["length"]])
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }

    lengths = sorted(sequence_lengths(pieces).values())
    assert 4096 - 8 <= lengths[1] and lengths[-1] == 4096


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows(), [(1, "one two three")], []],
    ids=["odd", "power_of_two", "empty"],
)
def test_sequences_contain_all_tokens_and_are_padded_unless_length_is_power_of_two(
    spark, rows
):
    config = PackingConfig(capacity=100, end_id=2)
    tokenizer = library(TRAINING_TOKENIZER)
    pieces_df = pack_documents(
        documents(spark, rows), load_vocabulary(TRAINING_TOKENIZER), config
    )
    pieces = sorted(collect_dicts(pieces_df), key=lambda piece: piece["offset"])
    token_counts = Counter(
        (p["doc_id"], token_id)
        for p in pieces
        for token_id in np.frombuffer(p["token_ids"], "<u4").tolist()
    )
    assert token_counts == Counter(
        (doc_id, token_id)
        for doc_id, text in rows
        for token_id in (*reference_token_ids(tokenizer, text), 2)
    )

    expected = defaultdict(bytes)
    for piece in pieces:
        expected[piece["sequence_id"]] += piece["token_ids"]
    for sequence_id, length in sequence_lengths(pieces).items():
        assert length <= 100
        expected[sequence_id] += packed(
            [9] * (0 if length.bit_count() == 1 else 100 - length)
        )
    sequences_df = assemble_sequences(pieces_df, config, pad_id=9)
    assert dict(sequences_df.select("sequence_id", "token_ids").collect()) == expected
