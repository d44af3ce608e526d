"""Type 2 slowly changing dimensions (SCD2): one row per version of a key.

A version is valid from `from_dt` (inclusive) to `to_dt` (exclusive). A null bound is open-ended.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.changes import ARRIVAL_ORDER_EXPR
from tillhouse.operators.joins import not_matching
from tillhouse.operators.merge import Update, merge_rows
from tillhouse.session import checkpoint


def merge_scd2(
    dimension_df: DataFrame, changes_df: DataFrame, key: list[str]
) -> DataFrame:
    """Apply any number of batches of deduplicated changes (see `soft_delete`) to the dimension in a single pass.

    A delete or a new `attribute_hash` closes a key's current versions at the change's `effective_ts`.
    A change that leaves the key without a current version opens one, unless it is a delete.
    """
    transitions_df = checkpoint(_find_state_transitions(changes_df, key))

    # A key's first transition closes an existing version immediately, or extends it if the hash is unchanged.
    closed_at = "IF(attribute_hash = source.state, source.to_dt, source.from_dt)"
    close_clause = Update(
        {"to_dt": closed_at, "current_flag": f"{closed_at} IS NULL"},
        when="current_flag",
    )
    first_transitions_df = transitions_df.filter("is_first").selectExpr(
        *key, "state", "from_dt", "to_dt"
    )
    updated_df = merge_rows(dimension_df, first_transitions_df, key, [close_clause])

    current_hashes_df = dimension_df.filter("current_flag").selectExpr(
        *key, "attribute_hash", "true AS is_first"
    )
    inserts_df = not_matching(
        transitions_df.filter("NOT is_deleted"),
        current_hashes_df,
        current_hashes_df.columns,
    )
    return updated_df.unionByName(
        inserts_df.withColumn("current_flag", F.isnull("to_dt")).selectExpr(
            *dimension_df.columns
        )
    )


def filter_as_of(dimension_df: DataFrame, as_of: Column) -> DataFrame:
    """Return the versions that are valid at `as_of`."""
    has_started = F.isnull("from_dt") | (F.col("from_dt") <= as_of)
    return dimension_df.filter(
        has_started & (F.isnull("to_dt") | (F.col("to_dt") > as_of))
    )


def _find_state_transitions(changes_df: DataFrame, key: list[str]) -> DataFrame:
    """Return the first change of each period in which a key's `state` (its hash, or null while deleted) is constant.

    Changes are already deduplicated, so a key's window holds one row per batch however often it changed.
    A change that takes effect only after a newer one is stale and is dropped.
    """
    key_window = Window.partitionBy(*key).orderBy("effective_ts")
    changes_df = changes_df.withColumn(
        "newest", F.max(F.expr(ARRIVAL_ORDER_EXPR)).over(key_window)
    ).filter(f"newest = {ARRIVAL_ORDER_EXPR}")
    state = F.when(~F.col("is_deleted"), F.col("attribute_hash"))
    with_state_df = changes_df.drop("newest").withColumns(
        {
            "state": state,
            "previous": F.lag(state).over(key_window),
            "is_first": F.row_number().over(key_window) == 1,
        }
    )
    transitions_df = with_state_df.filter("is_first OR state IS DISTINCT FROM previous")
    return transitions_df.withColumns(
        {
            "from_dt": F.col("effective_ts"),
            "to_dt": F.lead("effective_ts").over(key_window),
        }
    )
