"""Joins structured so that adaptive query execution (AQE) can broadcast small inputs and split skewed partitions.

Tables never get a broadcast hint: Spark chooses between broadcast and shuffle based on size. The only hint is on
the Bloom filter in `split_by_bloom_filter`, whose size has a fixed upper bound.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words. The false positive rate is about 0.5% at 3 million keys and 20% at 18 million.
_FILTER_WORDS = 2**20


def lookup_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a lookup `table` with one row per key.

    Spark only splits a skewed join if no upstream or downstream operator shares its partitioning, as an
    aggregation on the same key would. Wrapping the join key in an expression hides the shared
    partitioning from the optimizer, at the cost of one extra shuffle of the aggregated rows.
    """
    joined = rows.join(_with_opaque_key(table, on, table.columns), on, how)
    return _with_opaque_key(joined, on, dict.fromkeys([*rows.columns, *joined.columns]))


def matching(rows: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Return the rows whose key exists in `other` (semi join). Keys in `other` are deduplicated before the shuffle."""
    return _filter_by_keys(
        rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in on)),
        other,
        on,
        "=",
        "left_semi",
    )


def null_safe_semi_join(rows: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Like `matching`, but with null-safe equality."""
    return _filter_by_keys(rows, other, on, "<=>", "left_semi")


def not_matching(rows: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Return the rows whose key is null or missing from `other` (anti join)."""
    return _filter_by_keys(rows, other, on, "=", "left_anti")


def flag_matching(
    rows: DataFrame, other: DataFrame, on: list[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other`."""
    other_keys = other.selectExpr(*on, f"true AS {flag_column}").distinct()
    return lookup_join(rows, other_keys, on).selectExpr(
        *rows.columns, f"{flag_column} IS TRUE AS {flag_column}"
    )


def find_unmatched_keys(rows: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Return the distinct non-null keys of `rows` that are missing from `other`. Only key columns are shuffled."""
    return not_matching(rows.select(*on).dropna().distinct(), other, on)


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches for the keys in `other`.

    Matching is null-safe. Bloom filters allow false positives, so the first DataFrame still needs an exact join.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod({key_hash}, {_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    keys = other.select(
        *(F.col(name).try_cast(rows.schema[name].dataType).alias(name) for name in on)
    )
    bloom_filter = F.broadcast(
        keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
    )
    might_contain = F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `pad` is set, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, on: list[str], equality_op: str, how: str
) -> DataFrame:
    """Make the key opaque as in `lookup_join`, but only in the join condition, to preserve predicate pushdown."""
    keys = other.selectExpr(*(f"{name} AS _other_{name}" for name in on)).distinct()
    join_condition = " AND ".join(
        f"least({name}, NULL) {equality_op} least(_other_{name}, NULL)" for name in on
    )
    return rows.join(keys, F.expr(join_condition), how)


def _with_opaque_key(
    rows: DataFrame, key: list[str], columns: Iterable[str]
) -> DataFrame:
    return rows.selectExpr(
        *(
            f"greatest({name}, NULL) AS {name}" if name in key else name
            for name in columns
        )
    )
