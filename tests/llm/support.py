"""Small test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\r\n\t\x0b\x0c",
    "word",
    "Two  words\n",
    "It's THEIR'S, we'RE sure; 'tis 3.14e+10!\n\n\nNext\u00a0 line \u3000 here\x85x\x1cy.",
    "ΟΔΟΣ İstanbul ǅ STRAẞE Éte\u0301 =\u0338 a\u0301\u0323 Привет, МИР",
    "日本語のテキスト。한\u1112\u1161\u11ab 👩\u200d👩\u200d👧 \x00 \ufeff\ufffd",
    "a<|endoftext|>b \n\n<|endoftext|> <|ENDOFTEXT|><|startoftext|>.<|endoftext",
]

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "content count dropped fingerprint key Kept measures n_words number offset place root row row_key score shard "
    "size start text_hash token_ids toxic _key odd.name"
).split()


def random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a line of synthetic words ending in a full stop."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "ve",
        "dor",
        "é",
        "ni",
        "pa",
        "que",
    ]
    line = " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return f"{line.capitalize()}."


def edge_case_rows(long_words: int = 60_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a long text, duplicate rows, and duplicate, null and min/max ids."""
    rng = random.Random(0)
    long_text = "\n".join(random_sentence(rng, 20) for _ in range(long_words // 20))
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text], start=900))
    duplicate_row = (950, random_sentence(rng, 30))
    edge_id_rows = [
        (doc_id, random_sentence(rng, 30))
        for doc_id in (950, None, None, -(2**63), 2**63 - 1)
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1]),
        (None, None),
        *edge_id_rows,
    ]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    extra_columns = [
        F.when(F.col("doc_id") > 2, "extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        create_df(spark, "doc_id bigint, text string", rows)
        .select("*", *extra_columns)
        .repartition(3)
    )


def read_texts_by_id(folder: str | Path) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def best_id(ids, choose=min) -> int | None:
    return choose((doc_id for doc_id in ids if doc_id is not None), default=None)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
