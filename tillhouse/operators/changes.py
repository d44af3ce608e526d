"""Change data capture (CDC): order, deduplicate and apply change logs, or derive them from snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import flag_matching, lookup_join
from tillhouse.operators.merge import Delete, Insert, Update, from_source, merge_rows
from tillhouse.operators.numbering import repeat_rows
from tillhouse.session import checkpoint

# Arrival order. When an update is sent as a DELETE and an INSERT, they share a position and the INSERT sorts last.
ARRIVAL_ORDER_COLUMNS = ("batch_ts", "change_seq", "change_action")
ARRIVAL_ORDER_EXPR = f"struct({', '.join(ARRIVAL_ORDER_COLUMNS)})"
# Rows with equal values in these columns are duplicate deliveries of the same change.
CHANGE_ID_COLUMNS = ["change_seq", "change_action"]
UPSERT_ACTIONS = ("INSERT", "UPDATE")
CHANGE_ACTIONS = ("DELETE", *UPSERT_ACTIONS)


def has_key(key: list[str]) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in key))


def has_known_action() -> Column:
    return F.col("change_action").isin(*CHANGE_ACTIONS)


def filter_valid_changes(change_log: DataFrame, key: list[str]) -> DataFrame:
    """Return the changes that can be merged: those with a non-null key and a known action."""
    return change_log.filter(has_key(key) & has_known_action())


def get_latest_changes(
    changes: DataFrame, group_by: list[str], *aggs: Column
) -> DataFrame:
    """Return the latest change per group by arrival order, plus any additional aggregates in `aggs`.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    fields = ", ".join(column for column in changes.columns if column not in group_by)
    latest = changes.groupBy(*group_by).agg(
        F.expr(f"max_by(struct({fields}), {ARRIVAL_ORDER_EXPR}) AS _last"), *aggs
    )
    return latest.selectExpr("* EXCEPT (_last)", "_last.*")


def filter_newer_changes(
    changes: DataFrame, applied: DataFrame, key: list[str]
) -> DataFrame:
    """Return the changes newer than their key's high-water mark in `applied`, which excludes redeliveries."""
    watermarks = applied.groupBy(*key).agg(
        F.expr(f"max({ARRIVAL_ORDER_EXPR}) AS _reached")
    )
    return (
        lookup_join(changes, watermarks, key)
        .filter(f"_reached IS NULL OR {ARRIVAL_ORDER_EXPR} > _reached")
        .drop("_reached")
    )


def apply_change_log(
    target: DataFrame, change_log: DataFrame, key: list[str]
) -> DataFrame:
    """Return `target` with the change log applied. Deleted rows are removed."""
    latest = get_latest_changes(
        filter_valid_changes(change_log, key).selectExpr(
            *ARRIVAL_ORDER_COLUMNS, *target.columns
        ),
        key,
    )
    is_delete = "source.change_action = 'DELETE'"
    values = from_source(column for column in target.columns if column not in key)
    return merge_rows(
        target,
        latest,
        key,
        [Delete(when=is_delete), Update(values)],
        Insert(values, when=f"NOT {is_delete}"),
    )


def diff_snapshots(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Return the DELETE and INSERT rows that turn `before` into `after`, accounting for duplicate rows.

    `is_update` flags rows whose key has both actions. Identical rows cancel out in a partial aggregation,
    so neither duplicate rows nor hot keys are concentrated in one task.
    """
    columns = before.columns
    deltas = before.withColumn("_gain", F.lit(-1)).unionByName(
        after.select(*columns, F.lit(1).alias("_gain"))
    )
    net_deltas = checkpoint(
        deltas.groupBy(*columns).agg(F.sum("_gain").alias("_gain")).filter("_gain <> 0")
    )
    has_delete_and_insert = (F.min("_gain") < 0) & (F.max("_gain") > 0)
    updated_keys = (
        net_deltas.groupBy(*key)
        .agg(has_delete_and_insert.alias("_both_ways"))
        .filter("_both_ways")
    )
    changes = repeat_rows(
        flag_matching(net_deltas, updated_keys, key, "is_update"),
        F.abs("_gain"),
        "_copy",
    )
    action = F.when(F.col("_gain") > 0, "INSERT").otherwise("DELETE")
    return changes.select(action.alias("change_action"), "is_update", *columns)
