"""The journal stores every change the warehouse has received, along with the initial-load rows for its key.

A key's state in silver and gold depends only on that history. A table therefore catches up by replaying
the keys that have unread entries, and the result is independent of how changes were split into files,
the order in which the files arrived, and duplicate deliveries.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import Entity
from tillhouse.operators.changes import (
    ARRIVAL_ORDER_COLUMNS,
    ARRIVAL_ORDER_EXPR,
    filter_newer_changes,
)
from tillhouse.operators.joins import matching, not_matching, union_all
from tillhouse.operators.soft_delete import replay_soft_delete, deduplicate_changes
from tillhouse.session import Stage, staging
from tillhouse.sources.tables import VERSION, Table
from tillhouse.sources.warehouse import Warehouse

# Initial-load rows are the entries that did not come from a change batch.
_IS_INITIAL_LOAD = "batch_ts IS NULL"

type HistoryOf = Callable[[Warehouse, Entity, Table], History]


@dataclass(frozen=True)
class History:
    """All journal entries for a set of keys. The `is_unread` column marks those a consumer has not yet processed.

    `prior` is the subset of `entries` that the consumer starts from: initial-load rows and changes already read.
    """

    entity: Entity
    entries: DataFrame
    prior: DataFrame

    def loaded(self) -> DataFrame:
        """Return the keys' silver rows as of the initial load, before any changes."""
        return self.prior.filter(_IS_INITIAL_LOAD).select(*self.entity.silver.columns)

    def steps(self) -> DataFrame:
        changes_df = self.entries.filter(f"NOT {_IS_INITIAL_LOAD}").select(
            *self.entity.journal.columns
        )
        return deduplicate_changes(changes_df, self.entity.key)

    def silver(self) -> DataFrame:
        """Return the keys' silver rows after replaying all their changes."""
        return replay_soft_delete(self.loaded(), self.steps(), self.entity.key)

    def as_read(self) -> "History":
        """Return the history without unread changes. A key missing from it cannot have a row in the consumer yet."""
        return History(self.entity, self.prior, self.prior)

    def turns(self) -> DataFrame:
        """Return the keys that the unread entries add to silver (`has_entered`) or remove from it entirely.

        A new key is removed when its insert turns out to be followed by a delete in the same batch.
        """
        key = self.entity.key
        is_live_expr = f"NOT max_by(is_deleted, {ARRIVAL_ORDER_EXPR})"
        batch_states_df = self.entries.groupBy(*key, "effective_ts").agg(
            F.expr(f"effective_ts IS NULL OR {is_live_expr} AS now"),
            F.expr(
                f"effective_ts IS NULL OR ({is_live_expr} FILTER (WHERE NOT is_unread)) IS TRUE AS earlier"
            ),
        )
        key_states_df = batch_states_df.groupBy(*key).agg(
            F.bool_or("now").alias("has_entered"), F.bool_or("earlier").alias("earlier")
        )
        return key_states_df.filter("has_entered <> earlier").drop("earlier")


def append_to_journal(
    warehouse: Warehouse,
    entity: Entity,
    changes_df: DataFrame,
    delivery_id: str | None = None,
) -> None:
    """Append unseen changes (see `to_silver_changes`), plus the existing silver rows of keys new to the journal.

    `delivery_id` identifies exactly these changes. It is committed with them so that a retry can skip reading them.
    """
    silver = warehouse.silver(entity)
    journal = warehouse.journal(entity)
    mirrored = warehouse.mirrored(entity)
    key = entity.key
    if delivery_id and journal.marks.get("delivery") == delivery_id:
        return
    if (range_filter := key_range_filter(changes_df, key[0])) is None:
        return
    if offset := silver.position_in(mirrored):
        # Silver was rebuilt from a bronze table that already included these changes.
        applied_df = (
            mirrored.read_after(0)
            .filter(F.col(VERSION) <= offset)
            .select(*entity.bronze_key, *ARRIVAL_ORDER_COLUMNS)
        )
        changes_df = filter_newer_changes(
            changes_df,
            matching(
                applied_df.toDF(*key, *ARRIVAL_ORDER_COLUMNS).filter(range_filter),
                changes_df,
                key,
            ),
            key,
        )
    existing_df = matching(
        journal.narrow(journal.read().filter(range_filter), changes_df, key),
        changes_df,
        key,
    )
    with staging(warehouse.spark) as stage:
        if journal.exists():
            existing_df = stage(existing_df.select(*key, *ARRIVAL_ORDER_COLUMNS))
        initial_df = silver.read(not_matching(changes_df, existing_df, key)).filter(
            range_filter
        )
        entries_df = union_all(
            [
                not_matching(changes_df, existing_df, [*key, *ARRIVAL_ORDER_COLUMNS]),
                initial_df,
            ],
            pad=True,
        )
        journal.append(
            entries_df,
            {"delivery": delivery_id} if delivery_id else None,
            unless_empty=True,
        )


def unread_history(
    warehouse: Warehouse, entity: Entity, consumer: Table, stage: Stage | None = None
) -> History:
    """Return the history of keys with entries `consumer` has not read. Without `stage`, each use rescans the journal."""
    return _history_after(
        warehouse, entity, consumer.position_in(warehouse.journal(entity)), stage
    )


@contextmanager
def shared_histories(spark: SparkSession) -> Iterator[HistoryOf]:
    """Yield a cached `unread_history` that scans a journal once for all consumers at the same offset."""
    cache = {}

    def get_history(warehouse: Warehouse, entity: Entity, consumer: Table) -> History:
        journal = warehouse.journal(entity)
        cache_key = journal.path, consumer.position_in(journal), journal.version
        if cache_key not in cache:
            cache[cache_key] = unread_history(warehouse, entity, consumer, stage)
        return cache[cache_key]

    with staging(spark) as stage:
        yield get_history


def read_initial_silver(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Reconstruct a stored silver table as it was before its first change."""
    history = _history_after(warehouse, entity, 0)
    return not_matching(
        warehouse.silver(entity).read(), history.entries, entity.key
    ).unionByName(history.loaded())


def key_range_filter(df: DataFrame, column: str) -> Column | None:
    """Build a data-skipping predicate from the min/max range of `column` in `df`. Return None if `df` is empty."""
    min_value, max_value, has_null = df.agg(
        F.min(column), F.max(column), F.bool_or(F.isnull(column))
    ).first()
    if has_null is None:
        return None
    in_range = F.col(column).between(F.lit(min_value), F.lit(max_value))
    return in_range | F.isnull(column) if has_null else in_range


def _history_after(
    warehouse: Warehouse, entity: Entity, offset: int, stage: Stage | None = None
) -> History:
    """Return the history of the keys that have entries after journal version `offset`."""
    journal = warehouse.journal(entity)
    key = entity.key
    unread_df = journal.read_after(offset).withColumn("is_unread", F.lit(True))
    if not offset or (range_filter := key_range_filter(unread_df, key[0])) is None:
        return History(entity, unread_df, unread_df.filter(_IS_INITIAL_LOAD))
    consumed_df = (
        journal.read_after(0)
        .filter(F.col(VERSION) <= offset)
        .withColumn("is_unread", F.lit(False))
    )
    consumed_df = matching(
        journal.narrow(consumed_df.filter(range_filter), unread_df, key), unread_df, key
    )
    prior_df = unread_df.filter(_IS_INITIAL_LOAD).union(consumed_df)
    if stage:
        prior_df = stage(prior_df)
        consumed_df = prior_df.filter("NOT is_unread")
    return History(entity, unread_df.union(consumed_df), prior_df)
