"""Find near duplicates: documents linked, directly or transitively, by SimHash fingerprints a few bits apart.

Fingerprints are deduplicated first, then joined on their Golay keys (see `golay`). Each candidate pair is
verified by Hamming distance, and each task reduces the edges it finds to spanning trees.

A large cluster of near duplicates can create a hot key. Its fingerprints are instead joined on keys formed by
masking any three hex digits, which gives the same recall and limits each bucket to 4096 fingerprints.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import as_bytes, chunk_text_batches
from tillhouse.llm.corpus import (
    filter_by_document_keys,
    get_shuffle_partitions,
    select_hashed_texts,
)
from tillhouse.llm.golay import MAX_ERRORS, fuzzy_keys
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join, matching, not_matching
from tillhouse.operators.kernels import compress_paths
from tillhouse.session import stage

# Matches up to 64 KiB of text plus the rest of the last word. A block has fewer than 2**16 words.
_BLOCK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
# A key is hot if this many of its fingerprints appear in a sample whose rate is scaled to the hot key threshold.
_HOT_KEY_SAMPLE_COUNT = 32


def fingerprint_texts(
    documents: DataFrame, shingle_size: int = 3, seed: int = 42
) -> DataFrame:
    """Return `(doc_id, text_hash, fingerprint)` for every row, with the 64-bit SimHash stored as a bigint.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each shingle of `shingle_size` words is joined
    with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes.
    A shorter text forms a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle_size < 1:
        raise ValueError("A shingle has at least one word.")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            packed = b"".join(
                _fingerprint(text, shingle_size, seed)
                for text in as_bytes(batch["text"])
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(np.frombuffer(packed, "<i8"))
            )

    return select_hashed_texts(documents).mapInArrow(
        add_fingerprints, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, hot_key_threshold: int = 2048
) -> DataFrame:
    """Return `(node, root)` edges with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must hold distinct `fingerprint` values. Keys shared by more than about `hot_key_threshold` of
    them are detected by sampling. This only affects which join finds an edge, never whether it is found.
    """
    if not 0 <= max_distance <= MAX_ERRORS:
        raise ValueError(
            f"Golay keys cover bit distances from 0 to {MAX_ERRORS}, not {max_distance}."
        )
    # Each fingerprint expands into many keys, so even a small table is worth repartitioning.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    keys = _golay_keys(fingerprints.repartition(num_partitions, "fingerprint"))

    sample = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(hot_key_threshold))
        < _HOT_KEY_SAMPLE_COUNT
    )
    hot_keys = stage(
        _golay_keys(sample)
        .groupBy("key")
        .count()
        .filter(F.col("count") >= min(_HOT_KEY_SAMPLE_COUNT, hot_key_threshold))
    )
    if not hot_keys.isEmpty():
        hot_fingerprints = (
            matching(keys, hot_keys, ["key"]).select("fingerprint").distinct()
        )
        keys = not_matching(keys, hot_keys, ["key"]).unionByName(
            _masked_keys(hot_fingerprints.repartition(num_partitions))
        )

    def link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compress_paths(_verified_matches(batches, max_distance), limit=500_000)

    buckets = keys.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(link_buckets, "node bigint, root bigint")


def group_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `(doc_id, text_hash, fingerprint, root, component_id)` for every row, including duplicate rows.

    Each group is a connected component. `component_id` is its smallest `doc_id`, and `root` is its smallest
    fingerprint, which identifies the group even when ids are duplicated or null. Null, empty and blank texts all
    have fingerprint zero, so they share a group. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = stage(fingerprint_texts(documents, shingle_size))
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups = lookup_join(with_roots.drop("first_id"), component_ids, ["root"])
    return lookup_join(fingerprints, groups, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the smallest `doc_id` per `group_near_duplicates` group, preserving all columns."""
    min_id_rows = group_near_duplicates(documents, shingle_size, max_distance).filter(
        "doc_id <=> component_id"
    )
    return filter_by_document_keys(
        documents,
        min_id_rows.groupBy("root", "doc_id").agg(
            F.min("text_hash").alias("text_hash")
        ),
    )


def _fingerprint(text: bytes, shingle_size: int, seed: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingle_blocks(text, shingle_size):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def _shingle_blocks(text: bytes, shingle_size: int) -> Iterator[Iterator[bytes]]:
    words, word_count = [], 0
    for block in _BLOCK_PATTERN.finditer(text):
        block_words = block[0].lower().split()
        words = words[max(len(words) - shingle_size + 1, 0) :] + block_words
        word_count += len(block_words)
        yield map(
            b" ".join,
            zip(*(words[shift:] for shift in range(shingle_size)), strict=False),
        )
    if 0 < word_count < shingle_size:
        yield iter([b" ".join(words)])


def _golay_keys(fingerprints: DataFrame) -> DataFrame:
    def explode_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch["fingerprint"].to_numpy()
        keys, row_indices = fuzzy_keys(values)
        return pa.record_batch({"key": keys, "fingerprint": values[row_indices]})

    return fingerprints.select("fingerprint").mapInArrow(
        partial(map, explode_keys), "key bigint, fingerprint bigint"
    )


def _masked_keys(fingerprints: DataFrame) -> DataFrame:
    """Generate a join key per mask of three hex digits. Fingerprints share a key if their other digits match."""
    masks = [
        sum(0xF << 4 * digit for digit in digits)
        for digits in combinations(range(16), MAX_ERRORS)
    ]
    mask_literals = ", ".join(
        f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )
    with_masks = fingerprints.selectExpr(
        "fingerprint", f"explode(array({mask_literals})) AS mask"
    )
    return with_masks.selectExpr(
        "xxhash64(mask, fingerprint | mask) AS key", "fingerprint"
    )


def _verified_matches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield fingerprint pairs that share a key and are within `max_distance` bits. Input must be sorted by key."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        last_bucket_start = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        keys = np.concatenate([keys[last_bucket_start:], batch["key"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[last_bucket_start:], batch["fingerprint"].to_numpy()]
        )
        rows = np.arange(len(keys) - len(batch), len(keys))
        index_in_bucket = rows - np.searchsorted(keys, keys[rows])
        edges = [np.empty((2, 0), np.int64)]
        for lag in range(1, index_in_bucket.max(initial=0) + 1):
            rows = rows[index_in_bucket >= lag]
            index_in_bucket = index_in_bucket[index_in_bucket >= lag]
            matches = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows - lag]).view(np.uint64)
                )
                <= max_distance
            ]
            edges.append(np.array([fingerprints[matches], fingerprints[matches - lag]]))
        yield pa.record_batch(list(np.hstack(edges)), names=["node", "root"])
