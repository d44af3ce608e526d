"""Split documents into shards of nearly equal size using sample-based range partitioning.

Each document has a 63-bit sort key: a hash of its text followed by a hash of its id. Sorting by key gives a
pseudorandom order in which duplicate texts are adjacent. The key space starts as a single range. While any range
is oversized, its keys are sampled with probability proportional to document size, and it is split at the sample
quantiles. Consecutive ranges are then combined into shards based on their exact sizes.

Range boundaries fall between groups of duplicate texts. A group is split by id only if it is itself oversized.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import unique_column_name, text_or_empty
from tillhouse.session import stage

_ID_BITS = 22
_SAMPLES_PER_RANGE = 8


@dataclass(frozen=True)
class ShardPlan:
    """The start key, shard and row offset within that shard for each key range, in ascending key order."""

    starts: np.ndarray
    shards: np.ndarray
    first_slots: np.ndarray


def plan_shards(
    documents: DataFrame,
    shards: int,
    ranges_per_shard: int = 128,
    max_range_bytes: int = 512 * 2**20,
) -> ShardPlan:
    """Compute range boundaries and assign the ranges to `shards` shards.

    A shard's size differs from the mean by at most the largest document or `2 / ranges_per_shard` of the
    mean, whichever is greater. The target range size is capped at `max_range_bytes` because each range is sorted
    by a single task. One summary row and about eight sampled keys per range are collected to the driver.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    keys = stage(documents.select(_key().alias("key"), _document_size().alias("size")))
    starts = np.zeros(1, np.int64)
    for iteration in count():
        ranges = _compute_range_stats(keys, starts)
        target_bytes = min(
            ranges["bytes"].sum() / (shards * ranges_per_shard), max_range_bytes
        )
        is_oversized = ranges["bytes"] > max(2 * target_bytes, ranges["largest"].max())
        oversized = ranges[is_oversized & (ranges["low"] < ranges["high"])]
        if oversized.empty:
            return _assign_ranges_to_shards(ranges, shards)
        starts = np.union1d(
            starts,
            _split_oversized_ranges(keys, starts, oversized, target_bytes, iteration),
        )


def assign_shards(documents: DataFrame, plan: ShardPlan) -> DataFrame:
    """Add `size`, `shard` and `slot` columns to the `documents` that `plan` was computed from.

    `size` is the text's UTF-8 byte length plus one, and `slot` is a contiguous, zero-based row index per shard.
    Rows with the same id and text get adjacent slots in the same shard. Small inputs can leave shards empty.
    Null text is treated as empty, and a null id like any other id. Existing columns with these names are replaced.
    """
    key_col = unique_column_name(documents, "key")
    location_col = unique_column_name(documents, "place")

    @F.arrow_udf("range bigint, shard int, first_slot bigint")
    def locate(keys: pa.Array) -> pa.Array:
        range_indices = _find_range_indices(keys.to_numpy(), plan.starts)
        fields = [
            range_indices,
            plan.shards[range_indices],
            plan.first_slots[range_indices],
        ]
        return pa.StructArray.from_arrays(fields, ["range", "shard", "first_slot"])

    located = documents.withColumns(
        {"size": _document_size(), key_col: _key()}
    ).withColumn(location_col, locate(key_col))
    row_offset = (
        F.row_number().over(
            Window.partitionBy(f"{location_col}.range").orderBy(key_col, "doc_id")
        )
        - 1
    )
    sharded = located.withColumns(
        {
            "shard": F.col(f"{location_col}.shard"),
            "slot": F.col(f"{location_col}.first_slot") + row_offset,
        }
    )
    return sharded.drop(key_col, location_col)


def write_shards(documents: DataFrame, folder: str, shards: int) -> None:
    """Write `documents` as Parquet to new `<folder>/shard=<n>` partitions, with each file sorted by slot."""
    sharded = assign_shards(documents, plan_shards(documents, shards))
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _key() -> Column:
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), _ID_BITS + 1)
    return F.shiftleft(text_hash, _ID_BITS) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 64 - _ID_BITS
    )


def _document_size() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def _find_range_indices(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, keys, side="right") - 1


def _with_range_start(keys: DataFrame, starts: np.ndarray) -> DataFrame:
    @F.arrow_udf("bigint")
    def find_range_start(values: pa.Array) -> pa.Array:
        return pa.array(starts[_find_range_indices(values.to_numpy(), starts)])

    return keys.withColumn("start", find_range_start("key"))


def _compute_range_stats(keys: DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Return exact statistics for each non-empty range, in key order."""
    aggregations = {
        "bytes": F.sum("size"),
        "rows": F.count("*"),
        "largest": F.max("size"),
        "low": F.min("key"),
        "high": F.max("key"),
    }
    ranges = _with_range_start(keys, starts).groupBy("start")
    stats = ranges.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    return stats.toArrow().sort_by("start").to_pandas()


def _split_oversized_ranges(
    keys: DataFrame,
    starts: np.ndarray,
    oversized: pd.DataFrame,
    target_bytes: float,
    seed: int,
) -> np.ndarray:
    """Return new split points within the `oversized` ranges, about `target_bytes` apart."""
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    uniform_hash = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / 2.0**53
    sampled_by_key = keys.where(
        uniform_hash * bytes_per_sample < F.col("size")
    ).groupBy("key")
    weight = F.sum(F.greatest("size", F.lit(float(bytes_per_sample))))
    sample = (
        sampled_by_key.agg(weight.alias("weight")).toArrow().sort_by("key").to_pandas()
    )
    sample = sample[
        np.isin(starts[_find_range_indices(sample["key"], starts)], oversized["start"])
    ]

    quantiles = sample["key"][
        np.diff(sample["weight"].cumsum() // target_bytes, prepend=0) > 0
    ]
    # Also split at each range's maximum key, to guarantee progress even if the sample missed the range.
    split_points = np.concatenate([quantiles, oversized["high"]])
    single_group_starts = oversized["start"][
        _key_prefix(oversized["low"].to_numpy())
        == _key_prefix(oversized["high"].to_numpy())
    ]
    split_by_id = np.isin(
        starts[_find_range_indices(split_points, starts)], single_group_starts
    )
    groups, split_counts = np.unique(
        _key_prefix(split_points[~split_by_id]), return_counts=True
    )
    # Isolate a group that spans several quantiles in its own range, so the next pass can split it by id.
    group_boundaries = (
        np.concatenate([groups, groups[split_counts > 1] + 1]) << _ID_BITS
    )
    return np.concatenate(
        [split_points[split_by_id], group_boundaries[group_boundaries >= 0]]
    )


def _key_prefix(keys: np.ndarray) -> np.ndarray:
    return keys >> _ID_BITS


def _assign_ranges_to_shards(ranges: pd.DataFrame, shards: int) -> ShardPlan:
    """Divide the total bytes evenly among shards and assign each range to the shard containing its midpoint."""
    midpoints = ranges["bytes"].cumsum() - ranges["bytes"] / 2
    shard_ids = (midpoints / ranges["bytes"].sum() * shards).astype(np.int32)
    first_slots = ranges["rows"].groupby(shard_ids).cumsum() - ranges["rows"]
    return ShardPlan(
        ranges["start"].to_numpy(), shard_ids.to_numpy(), first_slots.to_numpy()
    )
