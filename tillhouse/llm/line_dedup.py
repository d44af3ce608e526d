"""Remove lines duplicated across many documents, such as menus, footers and notices.

1. The 8-byte line hashes are partitioned into shards. Each shard streams its hashes through two Bloom
   filters: a hash already in the seen-once filter is inserted into the seen-twice filter.
2. The seen-once filters, which grow with the corpus, stay local to their tasks. The seen-twice filters are
   folded to a bounded size and broadcast.
3. Only candidate lines, those matching the broadcast filters, are shuffled. They are counted by full key, so
   false positives cost time but do not affect the result.
4. Only documents with a candidate line are joined to the lines to drop. All others bypass the join.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import as_bytes, chunk_strings, chunk_text_batches
from tillhouse.llm.bloom import (
    HASHES_PER_WORD,
    sharded_might_contain,
    empty_filter,
    fold,
    insert,
    concat_shards,
    might_contain,
    get_shard_ids,
)
from tillhouse.llm.corpus import (
    KeepPolicy,
    let,
    row_key,
    get_shuffle_partitions,
    select_hashed_texts,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import stage

# Size of each of a shard's two Bloom filters before folding: enough for four million distinct lines.
_WORKING_FILTER_BYTES = 8 * 2**20
_SHARDS_PER_PARTITION = 4


class _Lines(NamedTuple):
    """Parallel arrays of row index, line number, key and hash for lines that meet the minimum length."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: pa.Array
    hashes: np.ndarray


def drop_shared_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: KeepPolicy = KeepPolicy.SMALLEST_ID,
    max_broadcast_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Deduplicate lines across documents and return `(doc_id, text, n_lines, n_dropped)` for every row.

    Text is split on "\\n", so an empty text has one line. A line's dedup key is the line with ASCII whitespace
    trimmed and A to Z lowercased. If a key has at least `min_length` code points and appears in at least
    `min_documents` documents, its lines are removed from every document except the one selected by `keep`.

    Rows with the same `doc_id`, including null, count as one document, but each produces its own output row.
    `keep` never selects a null id. Null text is treated as empty, other columns are ignored, and empty input
    returns no rows.
    """
    if min_documents < 2:
        raise ValueError("A line is shared only if at least two documents hold it.")
    texts = select_hashed_texts(documents)
    seen_twice = _build_duplicate_filter(texts, min_length, max_broadcast_bytes)

    find_candidates = partial(
        _find_candidate_lines, seen_twice=seen_twice, min_length=min_length
    )
    candidates = stage(
        texts.mapInArrow(
            find_candidates, "doc_id bigint, text_hash bigint, number int, key string"
        )
    )
    docs_by_key = candidates.select("key", "doc_id").distinct().groupBy("key")
    key_stats = docs_by_key.agg(
        F.count("*").alias("holders"), keep.among("doc_id").alias("keeper")
    )
    duplicates = lookup_join(
        candidates,
        key_stats.filter(F.col("holders") >= min_documents),
        ["key"],
        "inner",
    )
    to_drop = (
        duplicates.filter("NOT doc_id <=> keeper")
        .groupBy(row_key())
        .agg(F.collect_set("number").alias("dropped"))
    )

    @F.arrow_udf("boolean")
    def has_candidate(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _has_candidate_line(chunk, seen_twice, min_length)
                    for chunk in chunk_strings(batch)
                ]
            )
        )

    candidate_docs = (
        texts.filter(has_candidate("text"))
        .select("*", row_key())
        .join(to_drop, "row_key", "left")
    )
    all_docs = candidate_docs.unionByName(
        texts.filter(~has_candidate("text")), allowMissingColumns=True
    )
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    return all_docs.select(
        "doc_id",
        F.when(F.isnull("dropped"), F.col("text"))
        .otherwise(_without_lines("text", "dropped"))
        .alias("text"),
        (newline_count.cast("bigint") + 1).alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def _build_duplicate_filter(
    texts: DataFrame, min_length: int, max_bytes: int
) -> Broadcast:
    """Build and broadcast a sharded Bloom filter containing the hash of every duplicate key.

    Its size is capped at `max_bytes`, subject to a minimum of one word per shard.
    """
    shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession)
    max_words = max_bytes // (8 * shards)

    def build_filter(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once = empty_filter(_WORKING_FILTER_BYTES)
        seen_twice = empty_filter(_WORKING_FILTER_BYTES)
        n_duplicates = 0
        for batch in batches:
            batch_hashes = np.frombuffer(b"".join(as_bytes(batch["hashes"])), np.uint64)
            hashes, counts = np.unique(batch_hashes, return_counts=True)
            duplicates = hashes[(counts > 1) | might_contain(seen_once, hashes)]
            n_duplicates += np.count_nonzero(~might_contain(seen_twice, duplicates))
            insert(seen_twice, duplicates)
            insert(seen_once, hashes)
        folded = fold(seen_twice, min(2 * n_duplicates // HASHES_PER_WORD, max_words))
        yield pa.record_batch(
            {"shard": [group_key[0].as_py()], "words": [folded.tobytes()]}
        )

    partition_hashes = partial(_shard_line_hashes, shards=shards, min_length=min_length)
    sharded_hashes = texts.select("text").mapInArrow(
        partition_hashes, "shard bigint, hashes binary"
    )
    filters = sharded_hashes.groupBy("shard").applyInArrow(
        build_filter, "shard bigint, words binary"
    )
    return texts.sparkSession.sparkContext.broadcast(
        concat_shards(dict(filters.collect()), shards)
    )


def _shard_line_hashes(
    batches: Iterator[pa.RecordBatch], shards: int, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's line hashes packed by shard, emitting each hash at most twice per batch."""
    for batch in batches:
        batch_hashes = np.concatenate(
            [
                _extract_eligible_lines(chunk, min_length).hashes
                for chunk in chunk_strings(batch["text"])
            ]
        )
        hashes, counts = np.unique(batch_hashes, return_counts=True)
        hashes = np.repeat(hashes, np.minimum(counts, 2))
        hashes = hashes[np.argsort(get_shard_ids(hashes, shards))]
        shard_ids, starts = np.unique(get_shard_ids(hashes, shards), return_index=True)
        packed = [
            hashes[start:stop].tobytes()
            for start, stop in pairwise([*starts, len(hashes)])
        ]
        yield pa.record_batch(
            {"shard": shard_ids, "hashes": pa.array(packed, pa.binary())}
        )


def _find_candidate_lines(
    batches: Iterator[pa.RecordBatch], seen_twice: Broadcast, min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        lines = _extract_eligible_lines(batch["text"], min_length)
        is_candidate = sharded_might_contain(seen_twice.value, lines.hashes)
        doc_keys = batch.select(["doc_id", "text_hash"]).take(lines.rows[is_candidate])
        numbered = doc_keys.append_column(
            "number", pa.array(lines.numbers[is_candidate], pa.int32())
        )
        yield numbered.append_column("key", lines.keys.filter(is_candidate))


def _has_candidate_line(
    texts: pa.Array, seen_twice: Broadcast, min_length: int
) -> np.ndarray:
    lines = _extract_eligible_lines(texts, min_length)
    return np.isin(
        np.arange(len(texts)),
        lines.rows[sharded_might_contain(seen_twice.value, lines.hashes)],
    )


def _extract_eligible_lines(texts: pa.Array, min_length: int) -> _Lines:
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(lines.flatten())
    eligible = np.flatnonzero(pc.utf8_length(trimmed).to_numpy() >= min_length)
    keys = pc.ascii_lower(trimmed.take(eligible))
    rows = lines.value_parent_indices().to_numpy()[eligible]
    hashes = np.fromiter(map(xxh3_64_intdigest, as_bytes(keys)), np.uint64, len(keys))
    return _Lines(rows, eligible - lines.offsets.to_numpy()[rows], keys, hashes)


def _without_lines(text_col: str, dropped_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_col
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text_col, "\n"), join_remaining_lines)
