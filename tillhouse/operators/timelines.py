"""Temporal queries on versioned rows: point-in-time joins, and overlap and gap detection.

Versions are first aggregated to one row per key and period, so window sizes are bounded by the
number of distinct periods, regardless of how many duplicates a key has.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_literal
from tillhouse.operators.joins import lookup_join
from tillhouse.session import stage

# Maximum number of periods a row is compared with in a point-in-time join.
PERIODS_PER_BUCKET = 16


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: list[str],
    time_col: str,
    value_col: str,
    *,
    known_keys_only: bool = False,
) -> DataFrame:
    """Add to each row the minimum non-null `value_col` among its key's versions valid at `time_col`, or null.

    Joining on the key alone would pair every row of a hot key with all of its versions. Instead, each key's
    history is split into buckets of a fixed number of periods. A row finds its bucket by binary search, and the
    bucket becomes part of the join key. With `known_keys_only`, rows whose key has no versions at all are dropped.
    """
    periods_df = stage(bucket_periods(versions, key, value_col))
    bucket_starts_df = periods_df.filter("_opens_slot").select(*key, "_since")
    if known_keys_only:
        bucket_starts_df = bucket_starts_df.unionByName(
            versions.select(*key), allowMissingColumns=True
        )
    boundaries_df = bucket_starts_df.groupBy(*key).agg(
        F.sort_array(F.collect_list("_since")).alias("_grid")
    )

    probe_df = lookup_join(
        df, boundaries_df, key, "inner" if known_keys_only else "left"
    ).withColumn("_slot", F.lit(0))
    for power in reversed(
        range((periods_df.agg(F.max("_slot")).first()[0] or 0).bit_length())
    ):
        candidate = f"_slot + {2**power}"
        probe_df = probe_df.withColumn(
            "_slot",
            F.expr(
                f"IF(get(_grid, {candidate} - 1) <= {time_col}, {candidate}, _slot)"
            ),
        )
    key_conditions = [
        F.col(f"row.{column}") == F.col(f"period.{column}")
        for column in (*key, "_slot")
    ]
    range_conditions = [
        F.col("_since") <= F.col(time_col),
        F.col(time_col) < F.col("_until"),
    ]
    joined_df = (
        probe_df.drop("_grid")
        .alias("row")
        .join(periods_df.alias("period"), key_conditions + range_conditions, "left")
    )
    return joined_df.select(*(f"row.{name}" for name in df.columns), value_col)


def bucket_periods(versions: DataFrame, key: list[str], value_col: str) -> DataFrame:
    """Assign each key's disjoint periods to zero-based buckets (`_slot`). `_opens_slot` marks bucket starts after 0."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("_number")) - 1
    bucket_cols = {
        "_slot": (rank / PERIODS_PER_BUCKET).cast("int"),
        "_opens_slot": (rank > 0) & (rank % PERIODS_PER_BUCKET == 0),
    }
    return (
        _disjoint_periods(versions, key, value_col)
        .withColumns(bucket_cols)
        .drop("_number")
    )


def timeline_faults(versions: DataFrame, key: list[str]) -> DataFrame:
    """Return `version_count`, `current_count`, `overlap_pairs` and `gap_count` for each key.

    Overlapping pairs are counted with a sweep line over the versions' start and end timestamps,
    without enumerating the pairs.
    """
    valid_from, valid_to = _validity_bounds()
    has_duration = (valid_from < valid_to).cast("int")
    endpoints = F.array(
        F.struct(valid_from.alias("moment"), F.lit(True).alias("is_start")),
        F.struct(valid_to.alias("moment"), F.lit(False).alias("is_start")),
    )
    is_start = F.col("is_start")
    endpoint_counts_df = (
        versions.select(
            *key, "current_flag", has_duration.alias("weight"), F.inline(endpoints)
        )
        .groupBy(*key, "moment")
        .agg(
            F.count_if(is_start).alias("versions"),
            F.count_if(~is_start).alias("ends"),
            F.count_if(is_start & F.col("current_flag")).alias("current"),
            F.sum(F.when(is_start, F.col("weight")).otherwise(0)).alias("opened"),
            F.sum(F.when(is_start, F.col("weight")).otherwise(-F.col("weight"))).alias(
                "gain"
            ),
        )
    )
    key_window = Window.partitionBy(*key)
    sweep_df = endpoint_counts_df.withColumns(
        {
            "active": F.sum("gain").over(key_window.orderBy("moment")),
            "last_start": F.max(F.when(F.col("versions") > 0, F.col("moment"))).over(
                key_window
            ),
        }
    )
    return sweep_df.groupBy(*key).agg(
        F.sum("versions").alias("version_count"),
        F.sum("current").alias("current_count"),
        F.sum(F.expr("opened * (active - opened) + opened * (opened - 1) div 2")).alias(
            "overlap_pairs"
        ),
        F.count_if(F.expr("ends > 0 AND active = 0 AND moment < last_start")).alias(
            "gap_count"
        ),
    )


def _validity_bounds() -> tuple[Column, Column]:
    return F.coalesce("from_dt", timestamp_literal(datetime.min)), F.coalesce(
        "to_dt", timestamp_literal(datetime.max)
    )


def _disjoint_periods(versions: DataFrame, key: list[str], value_col: str) -> DataFrame:
    """Split each key's versions into numbered, disjoint periods `[_since, _until)`, each with its minimum value."""
    key_window = Window.partitionBy(*key)
    # Period n starts at the key's n-th distinct endpoint. An interval spans the periods `[_first, _last)`.
    endpoints_df = _resolve_nested_intervals(versions, key, value_col).withColumn(
        "_edge", F.explode(F.array("_since", "_end"))
    )
    endpoints_df = endpoints_df.withColumn(
        "_first", F.dense_rank().over(key_window.orderBy("_edge"))
    )
    endpoints_df = endpoints_df.withColumn(
        "_last", F.max("_first").over(Window.partitionBy(*key, "_end"))
    )

    exploded_df = endpoints_df.withColumn(
        "_number", F.explode(F.sequence("_first", "_last"))
    )
    periods_df = exploded_df.groupBy(*key, "_number").agg(
        F.max("_edge").alias("_since"),
        F.min(F.when(F.col("_number") < F.col("_last"), F.col(value_col))).alias(
            value_col
        ),
    )
    return periods_df.withColumn(
        "_until", F.lead("_since").over(key_window.orderBy("_number"))
    ).filter(F.isnotnull(value_col))


def _resolve_nested_intervals(
    versions: DataFrame, key: list[str], value_col: str
) -> DataFrame:
    """Resolve versions with the same end time into non-overlapping intervals `[_since, _end)`.

    Such versions are nested, so one is kept only if its value is lower than that of all that started earlier.
    Duplicates of a repeatedly loaded key are closed at the same time, so few intervals remain at any timestamp.
    """
    valid_from, valid_to = _validity_bounds()
    intervals_df = (
        versions.filter((valid_from < valid_to) & F.isnotnull(value_col))
        .groupBy(*key, valid_from.alias("_since"), valid_to.alias("_until"))
        .agg(F.min(value_col).alias(value_col))
        .repartition(*key)
    )
    same_end_window = Window.partitionBy(*key, "_until").orderBy("_since")
    preceding_min = F.min(value_col).over(
        same_end_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    minima_df = intervals_df.withColumn("_best", preceding_min).filter(
        f"_best IS NULL OR {value_col} < _best"
    )
    return minima_df.select(
        *key,
        "_since",
        F.coalesce(F.lead("_since").over(same_end_window), "_until").alias("_end"),
        value_col,
    )
