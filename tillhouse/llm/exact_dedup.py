"""Sort-based exact deduplication of documents.

Spark samples partition boundaries, range-partitions the normalised bytes and externally sorts each partition. This
makes duplicates adjacent, with the id to keep first, so one scan can compare each full text with its neighbour.

The sample is collected on the driver, so the partition key is `(prefix, digest, id)` rather than the full text.
To avoid skew, the digest distributes texts with a common prefix, and the id distributes a large duplicate group
across partitions. Only the two boundary groups of a partition can extend into another, so only those are
merged afterwards. Groups too large to buffer are streamed, and their sizes are resolved in the same merge step.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import tuples_to_batches, batches_to_tuples
from tillhouse.llm.corpus import (
    KeepPolicy,
    ascii_lower,
    filter_by_document_keys,
    select_hashed_texts,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import stage

_SPLITTER_BYTES = 32

# Rows with null `content` are documents. The rest summarise a streamed group or a group at a partition boundary.
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
        "text_sha256": pa.string(),
        "content": pa.binary(),
    }
)


def group_exact_duplicates(
    documents: DataFrame,
    keep: KeepPolicy = KeepPolicy.SMALLEST_ID,
    normalise: Callable[[Column], Column] = ascii_lower,
    ids_in_memory: int = 100_000,
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, text_sha256, text_hash)` for every row.

    Texts are duplicates if they are identical after `normalise`; `text_sha256` is the digest of the normalised text.
    Exactly one row per group is marked `kept`, even if several share its id. Duplicate rows count towards
    `group_size`. Null text is treated as empty, and a null id is kept only if the group has no other id. Other
    columns are ignored, and empty input returns no rows. Each task buffers at most `ids_in_memory` members of a
    group at a time; this limit does not affect the result.
    """
    content = normalise(F.col("text")).cast("binary")
    df = select_hashed_texts(documents).select(
        content.alias("content"), "doc_id", "text_hash"
    )
    df = df.select(
        "content", F.sha2("content", 256).alias("text_sha256"), "doc_id", "text_hash"
    )
    partitioned = df.repartitionByRange(
        F.substring("content", 1, _SPLITTER_BYTES), "text_sha256", "doc_id"
    )
    sorted_df = partitioned.sortWithinPartitions(
        "content", keep.first("doc_id"), "text_hash"
    )
    scanned = stage(
        sorted_df.mapInArrow(
            partial(_scan_range, ids_in_memory=ids_in_memory),
            from_arrow_schema(_SCAN_SCHEMA),
        )
    )

    summaries = scanned.where("content IS NOT NULL").groupBy("text_sha256", "content")
    merged_groups = summaries.agg(
        keep.among("keep_id").alias("best_id"), F.sum("group_size").alias("whole_size")
    )
    # Materialize this small table so Spark has size statistics to decide whether to broadcast it.
    merged_groups = stage(merged_groups.drop("content"))
    keep_id = F.coalesce("best_id", "keep_id")
    return lookup_join(
        scanned.where("content IS NULL"), merged_groups, ["text_sha256"]
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & keep_id.eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = KeepPolicy.SMALLEST_ID
) -> DataFrame:
    """Deduplicate documents, keeping one row per `group_exact_duplicates` group with all its columns unchanged."""
    return filter_by_document_keys(
        documents, group_exact_duplicates(documents, keep).where("kept")
    )


def _scan_range(
    batches: Iterator[pa.RecordBatch], ids_in_memory: int
) -> Iterator[pa.RecordBatch]:
    return tuples_to_batches(
        _compare_adjacent_rows(batches_to_tuples(batches), ids_in_memory), _SCAN_SCHEMA
    )


def _compare_adjacent_rows(
    rows: Iterator[tuple], ids_in_memory: int
) -> Iterator[tuple]:
    boundary_groups = {}
    for (content, digest), group in groupby(rows, key=itemgetter(0, 1)):
        members = (row[2:] for row in group)
        buffer = list(islice(members, ids_in_memory))
        keep_id = buffer[0][0]
        for size, (doc_id, text_hash) in enumerate(chain(buffer, members), start=1):
            yield doc_id, text_hash, keep_id, len(buffer), size == 1, digest, None
        summary = (None, None, keep_id, size, None, digest, content)
        if size > len(buffer):
            yield summary
        else:
            boundary_groups[content[:_SPLITTER_BYTES], digest] = summary
            boundary_groups = {
                key: boundary_groups[key]
                for key in (min(boundary_groups), max(boundary_groups))
            }
    yield from boundary_groups.values()
