"""Incremental merges of changes into warehouse tables.

Changes are appended to the entity's journal. Silver and gold then each replay the keys that have unconsumed
entries, and commit their journal offset together with the rows for those keys. Any step can therefore fail
or be retried without losing a change or applying one twice, and write volume scales with the size of the
change rather than the size of the table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import (
    CUSTOMER,
    DIMENSIONS,
    ENTITIES,
    ITEM,
    SALES,
    STORE,
    Entity,
)
from tillhouse.model.schemas import BIGINT, STRING, TIMESTAMP, define_schema
from tillhouse.operators.changes import (
    get_latest_changes,
    apply_change_log,
    filter_newer_changes,
    filter_valid_changes,
)
from tillhouse.operators.joins import (
    lookup_join,
    matching,
    null_safe_semi_join,
    union_all,
)
from tillhouse.operators.soft_delete import classify_changes, drop_noop_changes
from tillhouse.operators.versions import merge_scd2
from tillhouse.plans.journal import (
    History,
    HistoryOf,
    append_to_journal,
    key_range_filter,
    unread_history,
)
from tillhouse.plans.layers import (
    LoadedTables,
    flag_has_parents,
    to_dimension,
    to_fact,
    to_silver_changes,
)
from tillhouse.plans.load import ensure_bronze, ensure_silver, load_dimension, load_fact
from tillhouse.session import Stage, checkpoint, run_concurrently, staging
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.layouts import days
from tillhouse.sources.tables import (
    Table,
    get_latest_offsets,
    is_behind,
    read_unconsumed,
)
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_FEED = define_schema(
    "customer_feed",
    customer_id=BIGINT,
    batch_ts=TIMESTAMP,
    change_kind=STRING,
    customer_ext_id=STRING,
    attribute_hash=STRING,
)


def merge_bronze(warehouse: Warehouse, entity: Entity, log: DataFrame) -> None:
    """Sync a bronze table with its source system by applying the latest change for each key."""
    bronze = warehouse.bronze(entity)
    mirror_log = warehouse.mirrored(entity)
    key = entity.bronze_key
    mirror_log.append(
        get_latest_changes(
            filter_newer_changes(
                filter_valid_changes(log, key), mirror_log.read(), key
            ),
            key,
        )
    )
    if is_behind(bronze, mirror_log):
        changes, offsets = read_unconsumed(bronze, mirror_log)
        with staging(warehouse.spark) as stage:
            # Delete only keys that exist in the table, since every later read has to join against the deletes.
            existing_df = stage(bronze.read(changes))
            bronze.upsert(
                apply_change_log(existing_df, changes, key), existing_df, offsets
            )


def merge_silver(
    warehouse: Warehouse,
    entity: Entity,
    changes: DataFrame,
    delivery: str | None = None,
    history_of: HistoryOf = unread_history,
) -> None:
    """Append any new `changes` to the journal (see `append_to_journal`) and apply them to silver."""
    append_to_journal(warehouse, entity, changes, delivery)
    _catch_up_silver(warehouse, entity, history_of)


def merge_dimension(
    warehouse: Warehouse, entity: Entity, history_of: HistoryOf = unread_history
) -> None:
    """Merge the journal into a dimension, as SCD Type 2 if it keeps history and as SCD Type 1 otherwise."""
    dimension = warehouse.gold(entity)
    journal = warehouse.journal(entity)
    if not is_behind(dimension, journal):
        return
    history = history_of(warehouse, entity, dimension)
    if entity.valid_from:
        updates_df, outdated_df = _get_version_updates(history)
    else:
        updates_df = to_dimension(entity, history.silver())
        outdated_df = history.as_read().entries
    dimension.upsert(updates_df, outdated_df, get_latest_offsets(journal))


def merge_silver_and_dimension(
    warehouse: Warehouse, loaded: LoadedTables, entity: Entity
) -> None:
    """Merge an entity's change log into silver and its dimension concurrently, first loading either if missing."""
    ensure_silver(warehouse, loaded, entity)
    if not warehouse.gold(entity).exists():
        load_dimension(warehouse, entity)
    append_to_journal(
        warehouse, entity, to_silver_changes(entity, loaded.inputs.read(entity.log))
    )
    run_concurrently(
        warehouse.spark,
        (
            partial(merge, warehouse, entity)
            for merge in (_catch_up_silver, merge_dimension)
        ),
    )


def merge_fact(warehouse: Warehouse, history_of: HistoryOf = unread_history) -> None:
    """Update the fact table by reprocessing the silver sales lines that changed or whose parent rows changed.

    A parent satisfies the foreign key check once it is inserted into silver, even if it is later soft-deleted.
    """
    fact = warehouse.gold(SALES)
    quarantine = warehouse.waiting_lines()
    journals = list(map(warehouse.journal, ENTITIES))
    if not any(is_behind(fact, journal) for journal in journals):
        return
    for entity in ENTITIES:
        _catch_up_silver(warehouse, entity, history_of)
    if any(
        fact.position_in(journal) < quarantine.position_in(journal)
        for journal in journals
    ):
        # The fact table was restored from a backup. Rebuild it, as the quarantine no longer holds the orphans from then.
        load_fact(warehouse)
        return
    with staging(warehouse.spark) as stage:
        keys_df = stage(_find_lines_to_reprocess(warehouse, stage, history_of))
        if (range_filter := key_range_filter(keys_df, SALES.key[0])) is None:
            fact.append(fact.schema.empty(fact.spark), get_latest_offsets(*journals))
            return
        sales_df = stage(
            to_fact(warehouse.silver(SALES).read(keys_df).filter(range_filter))
        )
        sales_df = flag_has_parents(
            sales_df,
            {entity: warehouse.silver(entity).read(sales_df) for entity in DIMENSIONS},
            stage,
        )
        # The quarantine table tracks the lines to retry when a parent arrives late. Extra entries are harmless,
        # so add lines before writing the fact table and remove them only afterwards.
        previous_version = quarantine.version
        quarantine.append(sales_df.filter("NOT has_parents"))
        fact.upsert(
            sales_df.filter("has_parents"),
            keys_df.filter("may_be_stored"),
            get_latest_offsets(*journals),
        )
        quarantine.upsert(
            quarantine.read_after(previous_version),
            quarantine.read(keys_df).filter(range_filter),
            get_latest_offsets(*journals),
        )


def customer_feed(warehouse: Warehouse) -> Table:
    """Return the change feed table, which records how each batch changed each silver customer."""
    return warehouse.table(
        warehouse.state_area(), CUSTOMER_FEED, days("batch_ts"), CUSTOMER.key
    )


def update_customer_feed(warehouse: Warehouse) -> Table:
    """Apply unconsumed journal entries to the `customer_feed` table and return it."""
    feed = customer_feed(warehouse)
    journal = warehouse.journal(CUSTOMER)
    if is_behind(feed, journal):
        history = unread_history(warehouse, CUSTOMER, feed)
        classified_df = drop_noop_changes(
            classify_changes(history.loaded(), history.steps(), CUSTOMER.key)
        )
        value_columns = {
            name: F.when(~F.col("is_deleted"), F.col(name))
            for name in ("customer_ext_id", "attribute_hash")
        }
        feed.upsert(
            classified_df.withColumns(value_columns),
            history.as_read().entries,
            get_latest_offsets(journal),
        )
    return feed


def _catch_up_silver(
    warehouse: Warehouse, entity: Entity, history_of: HistoryOf = unread_history
) -> None:
    silver = warehouse.silver(entity)
    journal = warehouse.journal(entity)
    if is_behind(silver, journal):
        history = history_of(warehouse, entity, silver)
        silver.upsert(
            history.silver(), history.as_read().entries, get_latest_offsets(journal)
        )


def _get_version_updates(history: History) -> tuple[DataFrame, DataFrame]:
    """Return the SCD Type 2 versions to write and the existing ones they replace, identified by key and `from_dt`.

    Versions closed before their key's earliest unconsumed change are unaffected and are not rewritten.
    """
    entity, key = history.entity, history.entity.key
    versions_df = checkpoint(
        merge_scd2(to_dimension(entity, history.loaded()), history.steps(), key)
    )
    replay_start_df = (
        history.entries.filter("is_unread")
        .groupBy(*key)
        .agg(F.min("effective_ts").alias("restart"))
    )
    # Any consumed change may have opened a version that a late-arriving change now invalidates.
    consumed_df = history.entries.filter("NOT is_unread AND effective_ts IS NOT NULL")
    consumed_df = consumed_df.selectExpr(
        *key, "effective_ts AS from_dt", "effective_ts AS to_dt"
    )
    periods_df = lookup_join(
        versions_df.select(*consumed_df.columns).union(consumed_df),
        replay_start_df,
        key,
    )
    outdated_df = periods_df.filter("to_dt IS NULL OR to_dt >= restart")
    return null_safe_semi_join(versions_df, outdated_df, [*key, "from_dt"]), outdated_df


def _find_lines_to_reprocess(
    warehouse: Warehouse, stage: Stage, history_of: HistoryOf
) -> DataFrame:
    """Return the keys of changed lines, quarantined lines whose parent arrived, and newly orphaned fact lines."""
    fact = warehouse.gold(SALES)
    changed_df = history_of(warehouse, SALES, fact).entries
    key_dfs = [
        changed_df.selectExpr(
            *SALES.key, "effective_ts IS NULL OR NOT is_unread AS may_be_stored"
        )
    ]
    if changed_dimensions := [
        entity for entity in DIMENSIONS if is_behind(fact, warehouse.journal(entity))
    ]:
        parent_changes_df = stage(
            union_all(
                (
                    history_of(warehouse, entity, fact).turns()
                    for entity in changed_dimensions
                ),
                pad=True,
            )
        )
        counts_df = parent_changes_df.groupBy("has_entered").agg(
            *(F.count(*entity.key) for entity in changed_dimensions)
        )
        for is_added, *entity_counts in counts_df.collect():
            sales_df = (warehouse.waiting_lines() if is_added else fact).read()
            parent_keys_df = parent_changes_df.filter(F.col("has_entered") == is_added)
            key_dfs += [
                matching(sales_df, parent_keys_df, entity.key).selectExpr(
                    *SALES.key, "true AS may_be_stored"
                )
                for entity, count in zip(changed_dimensions, entity_counts, strict=True)
                if count
            ]
    return union_all(key_dfs)


# Each job below loads any required tables that are missing, merges the full change logs into them
# and returns the resulting table. The jobs are idempotent when rerun on the same root.


def merge_bronze_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the customer changes into bronze, updating, deleting and inserting raw rows."""
    warehouse = Warehouse(spark, root)
    inputs = Inputs(spark, data_dir)
    ensure_bronze(warehouse, inputs, CUSTOMER)
    merge_bronze(warehouse, CUSTOMER, inputs.read(CUSTOMER.log))
    return warehouse.bronze(CUSTOMER).read()


def merge_silver_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the customer changes into silver, applying soft deletes and recomputing the email and attribute hashes."""
    return _replay_to_silver(spark, data_dir, root, CUSTOMER).silver(CUSTOMER).read()


def merge_silver_item(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the item changes into silver, applying soft deletes."""
    return _replay_to_silver(spark, data_dir, root, ITEM).silver(ITEM).read()


def merge_silver_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the store changes into silver, applying soft deletes and recomputing the attribute hash."""
    return _replay_to_silver(spark, data_dir, root, STORE).silver(STORE).read()


def merge_silver_store_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert new and corrected sales lines into silver, soft-deleting cancelled and invalidated ones."""
    return _replay_to_silver(spark, data_dir, root, SALES).silver(SALES).read()


def scd2_dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge customer changes as SCD Type 2: a delete closes the current version, and a new hash supersedes it."""
    return _replay_to_dimension(spark, data_dir, root, CUSTOMER)


def scd2_dim_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge store changes as SCD Type 2: a delete closes the current version, and a new hash supersedes it."""
    return _replay_to_dimension(spark, data_dir, root, STORE)


def scd1_dim_item(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge item changes as SCD Type 1: overwrite changed items, insert new ones and remove deleted ones."""
    return _replay_to_dimension(spark, data_dir, root, ITEM)


def merge_fact_store_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the fact table: upsert changed lines, delete cancelled ones and insert those with late-arriving dimensions."""
    with staging(spark) as stage:
        warehouse = Warehouse(spark, root)
        loaded = LoadedTables(spark, data_dir, stage)
        run_concurrently(
            spark,
            (partial(ensure_silver, warehouse, loaded, entity) for entity in ENTITIES),
        )
    if not (warehouse.gold(SALES).exists() and warehouse.waiting_lines().exists()):
        load_fact(warehouse)
    run_concurrently(
        spark,
        (partial(_merge_log, warehouse, loaded.inputs, entity) for entity in ENTITIES),
    )
    merge_fact(warehouse)
    return warehouse.gold(SALES).read()


def cascade_silver_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a change feed of the silver customer merge for downstream steps, excluding no-op changes."""
    return update_customer_feed(
        _replay_to_silver(spark, data_dir, root, CUSTOMER)
    ).read()


def _replay_to_silver(
    spark: SparkSession, data_dir: str, root: str | None, entity: Entity
) -> Warehouse:
    with staging(spark) as stage:
        warehouse = Warehouse(spark, root)
        loaded = LoadedTables(spark, data_dir, stage)
        ensure_silver(warehouse, loaded, entity)
    _merge_log(warehouse, loaded.inputs, entity)
    return warehouse


def _replay_to_dimension(
    spark: SparkSession, data_dir: str, root: str | None, entity: Entity
) -> DataFrame:
    warehouse = Warehouse(spark, root)
    merge_silver_and_dimension(warehouse, LoadedTables(spark, data_dir), entity)
    return warehouse.gold(entity).read()


def _merge_log(warehouse: Warehouse, logs: Inputs, entity: Entity) -> None:
    merge_silver(warehouse, entity, to_silver_changes(entity, logs.read(entity.log)))
