"""Test that encoding, decoding and token counting match the `tokenizers` library."""

import hashlib
import json
import os
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    library,
    edge_case_rows,
    packed,
    read_texts_by_id,
)
from tests.support import bag, create_df
from tillhouse.llm import queries
from tillhouse.llm.bpe import Decoder, Encoder, decode_texts, encode_texts
from tillhouse.llm.pretokens import PreTokenizer
from tillhouse.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tillhouse.llm.transducer import Transducer
from tillhouse.llm.vocabulary import (
    BYTE_TO_UNICODE,
    UnsupportedTokenizer,
    Vocabulary,
    load_vocabulary,
)

FRAGMENTS = [
    *" \n\t'.,|<>!019aAsStZéΣİß\u0301\u00a0\u2003\u180e\x1c\x85日😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
texts = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.characters(codec="utf-8")), max_size=40
).map("".join)


def toy_vocabulary(merges: list[tuple[str, str]]) -> Vocabulary:
    tokens = dict.fromkeys([*BYTE_TO_UNICODE, *map("".join, merges)])
    return Vocabulary(
        {token: token_id for token_id, token in enumerate(tokens)},
        merges,
        "",
        {},
        {},
        True,
    )


@pytest.fixture(
    scope="module", params=[queries.TRAINING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def tokenizer(name) -> Tokenizer:
    return library(name)


@pytest.fixture(scope="module")
def vocabulary(name) -> Vocabulary:
    return load_vocabulary(name)


def test_encoding_and_counts_match_reference_for_arbitrary_text(tokenizer, vocabulary):
    encoders = [Encoder(vocabulary), Encoder(vocabulary, block_bytes=16)]
    counter = TokenCounter(vocabulary)

    @settings(deadline=None, database=None, derandomize=True, max_examples=150)
    @given(st.lists(texts, max_size=4))
    def assert_matches_reference(batch):
        column = pa.array(batch, pa.string())
        expected = [reference_token_ids(tokenizer, text) for text in batch]
        for encoder in encoders:
            assert encoder.encode(column).to_pylist() == list(map(packed, expected))
        assert counter.count(column).tolist() == list(map(len, expected))

    assert_matches_reference()


def test_encoding_matches_reference_around_split_boundaries(tokenizer, vocabulary):
    rng = random.Random(6)
    batch = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(10_000)
    ]
    assert Encoder(vocabulary).encode(pa.array(batch)).to_pylist() == [
        packed(reference_token_ids(tokenizer, t)) for t in batch
    ]


def test_splitting_at_digits_and_punctuation_preserves_tokens(tokenizer, vocabulary):
    rng = random.Random(17)
    fragments = [
        *"07aZt' =<|日龥かカー䷀。，、！²\u3099\u0338\u20e3\u3000",
        "<|endoftext|>",
    ]
    batch = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(10_000)
    ]
    assert Encoder(vocabulary).encode(pa.array(batch)).to_pylist() == [
        packed(reference_token_ids(tokenizer, t)) for t in batch
    ]


@pytest.mark.parametrize(
    "unit", ["1024,-7.5;", "9f86d081", "今天天气很好，我们去散步。", "これはペンです。"]
)
def test_text_without_spaces_is_split_into_bounded_blocks(tokenizer, vocabulary, unit):
    text, block_bytes = unit * 500, 256
    blocks = list(PreTokenizer(vocabulary, block_bytes).blocks(pa.array([text])))
    assert len(blocks) >= len(text.encode()) / block_bytes
    assert Encoder(vocabulary, block_bytes).encode(pa.array([text])).to_pylist() == [
        packed(reference_token_ids(tokenizer, text))
    ]


@pytest.mark.parametrize("special", ["<slot12b>", "[完。]"])
def test_special_tokens_are_not_split(tokenizer, vocabulary, special):
    encoded = Encoder(replace(vocabulary, special_ids={special: 60_000})).encode(
        pa.array([f"a1{special}2"])
    )
    assert encoded.to_pylist() == [
        packed(
            [
                *reference_token_ids(tokenizer, "a1"),
                60_000,
                *reference_token_ids(tokenizer, "2"),
            ]
        )
    ]


def test_words_longer_than_window_are_streamed(tokenizer, vocabulary):
    length = 4 * Transducer(vocabulary).window
    rng = random.Random(7)
    batch = [
        "a" * length,
        "".join(rng.choices("etaoinshré", k=length)),
        "=-" * length,
        " " * length + "x",
    ]
    assert Encoder(vocabulary).encode(pa.array(batch)).to_pylist() == [
        packed(reference_token_ids(tokenizer, t)) for t in batch
    ]


def test_lookahead_covers_chained_merges():
    # The last character determines how all preceding characters are merged.
    transducer = Transducer(
        toy_vocabulary([("e", "f"), ("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")])
    )
    short_word_ids, long_word_ids = transducer.encode(
        pa.array([b"abcde", b"abcdef"])
    ).to_pylist()
    assert short_word_ids[0] != long_word_ids[0] and transducer.lookahead == 5


@pytest.mark.parametrize("seed", range(20))
def test_minimum_window_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 10:
        left, right = rng.choices(
            tokens, weights=[len(token) ** -2 for token in tokens], k=2
        )
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = toy_vocabulary(merges)
    transducer = Transducer(vocabulary)
    reference_model = models.BPE(vocabulary.ids, merges)
    transducer.window = transducer.lookahead + max(map(len, tokens))
    words = ["".join(rng.choices(tokens, k=60)) for _ in range(50)]
    assert transducer.encode(pa.array(words)).to_pylist() == [
        [t.id for t in reference_model.tokenize(word)] for word in words
    ]


def test_decoding_is_independent_of_chunk_boundaries(tokenizer, vocabulary):
    decoder = Decoder(vocabulary)
    rng = random.Random(8)
    id_sequences = [reference_token_ids(tokenizer, text) for text in EDGE_CASE_TEXTS]
    # Random IDs cover invalid UTF-8 and out-of-vocabulary tokens.
    id_sequences += [
        [rng.randrange(rng.choice([256, 60_000])) for _ in range(12)]
        for _ in range(300)
    ]
    for ids in id_sequences:
        expected = tokenizer.decode(ids, skip_special_tokens=False)
        assert (
            decoder.decode(packed(ids))
            == "".join(decoder.stream(np.array([token_id]) for token_id in ids))
            == expected
        )


def test_single_token_strings_exclude_entries_that_merge_differently():
    vocabulary = toy_vocabulary([("b", "c"), ("a", "b"), ("ab", "c")])
    single_token_strings = find_single_token_strings(
        vocabulary, Transducer(vocabulary)
    ).to_pylist()
    assert b"ab" in single_token_strings and b"abc" not in single_token_strings


def test_rejects_unsupported_tokenizers(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], queries.COUNTING_TOKENIZER).read_text()
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(UnsupportedTokenizer, match="ByteLevel"):
        load_vocabulary("other.json", str(tmp_path))
    valid_vocabulary = toy_vocabulary([("a", "b"), ("ab", "c")])
    with pytest.raises(UnsupportedTokenizer, match="made after"):
        Transducer(replace(valid_vocabulary, merges=valid_vocabulary.merges[::-1]))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_is_encoded_decoded_and_counted(spark, tokenizer, vocabulary, rows):
    input_df = documents(spark, rows)
    reference_rows = [
        (doc_id, text or "", reference_token_ids(tokenizer, text))
        for doc_id, text in rows
    ]
    assert bag(decode_texts(encode_texts(input_df, vocabulary), vocabulary)) == Counter(
        (doc_id, packed(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, _, ids in reference_rows
    )
    expected_counts = Counter(
        (doc_id, len(text.encode()), len(ids)) for doc_id, text, ids in reference_rows
    )
    assert bag(count_tokens(input_df, vocabulary)) == expected_counts


def test_null_token_ids_decode_to_empty_string(spark, vocabulary):
    encoded_df = create_df(spark, "doc_id bigint, token_ids binary", [(1, None)])
    assert decode_texts(encoded_df, vocabulary).collect() == [(1, b"", "")]


def test_queries_match_reference_tokenizers(spark, data_root):
    data_dir, training_tokenizer, counting_tokenizer = data_root / "sf0.001", *map(
        library, ["word_bpe_49k.json", "byte_bpe_50k.json"]
    )
    expected_round_trips = Counter()
    expected_counts = Counter()
    for doc_id, text in read_texts_by_id(data_dir).items():
        ids = reference_token_ids(training_tokenizer, text)
        token_count = len(reference_token_ids(counting_tokenizer, text))
        payloads = (
            packed(ids),
            training_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_round_trips[
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
        expected_counts[
            doc_id, len(text.encode()), token_count, token_count > 1024
        ] += 1
    assert bag(queries.bpe_round_trip(spark, str(data_dir))) == expected_round_trips
    assert bag(queries.document_token_counts(spark, str(data_dir))) == expected_counts
