"""Reproduce the merge behavior of the legacy SQL warehouse, for validating a migration.

The legacy merges differ from ours as follows:

- Attribute hashes are computed differently on load, on insert and on update.
- A change to a customer or store closes its current version, but only the next change opens a new one.
- Deleted items remain in the item dimension.
- Sales are matched on ticket number only, so a change overwrites or deletes every line of its ticket.
- Changed sales skip quality and referential integrity checks, and their date is not stored.
- A change with a null key, or a sale with a null ticket, never matches. It is inserted unless it is a delete.

Where the legacy merges are ambiguous or would fail, our rules apply: the last change in a batch wins,
redelivered changes are deduplicated, and unparseable times become null.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.totals import total
from tillhouse.model.entities import CUSTOMER, ENTITIES, SALES, STORE, Entity
from tillhouse.operators.changes import (
    ARRIVAL_ORDER_COLUMNS,
    has_known_action,
    get_latest_changes,
)
from tillhouse.operators.joins import (
    flag_matching,
    lookup_join,
    matching,
    not_matching,
    split_by_bloom_filter,
    union_all,
)
from tillhouse.operators.merge import Update, from_source, merge_rows
from tillhouse.operators.soft_delete import (
    apply_classified_changes,
    classify_changes,
    drop_noop_changes,
    live,
    merge_soft_delete,
    deduplicate_changes,
)
from tillhouse.operators.versions import merge_scd2
from tillhouse.plans.layers import (
    LoadedTables,
    Parents,
    RefreshedTables,
    transform_changes,
    to_dimension,
    to_fact,
    drop_orphan_lines,
)
from tillhouse.plans.summaries import active_totals
from tillhouse.session import checkpoint, run_concurrently, stage
from tillhouse.sources.warehouse import Warehouse

# Attribute hash inputs that the legacy merges substitute, as (on insert, on update).
_HASHED_EMAIL = {"c_email_address": "md5(c_email_address)"}
FINGERPRINT_OVERRIDES = {
    CUSTOMER: (_HASHED_EMAIL, _HASHED_EMAIL),
    STORE: (
        {"s_store_id": "s_store_sk"},
        {"s_store_id": "s_store_sk", "s_zip": "s_country"},
    ),
}

_TICKET_KEY = ["ticket_number"]


def build_legacy_tables(
    loaded: LoadedTables, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Build an entity's silver and gold tables as if the legacy merges had run once per change log batch."""
    changes = _changes(loaded, entity)
    merge_key = F.col(entity.key[0])
    build_tables = (
        _build_sales_tables
        if entity is SALES
        else _build_scd2_tables if entity.valid_from else _build_item_tables
    )
    silver_df, gold_df = build_tables(
        loaded, entity, changes.filter(merge_key.isNotNull())
    )

    null_key_df = live(changes.filter(merge_key.isNull())).distinct()
    if entity.valid_from:
        scd2_columns = {
            "attribute_hash": F.col("insert_hash"),
            "from_dt": F.col("effective_ts"),
            "current_flag": F.lit(True),
        }
        null_key_df = null_key_df.withColumns(scd2_columns)
    null_key_gold_df = (
        to_fact(null_key_df) if entity is SALES else entity.gold.pad(null_key_df)
    )
    return silver_df.unionByName(entity.silver.pad(null_key_df)), gold_df.unionByName(
        null_key_gold_df
    )


def _changes(loaded: LoadedTables, entity: Entity) -> DataFrame:
    """Read an entity's change log as the legacy merges do, filtering only on the change action."""
    log_df = loaded.inputs.read(entity.log).filter(has_known_action())
    if entity not in FINGERPRINT_OVERRIDES:
        return transform_changes(replace(entity, quality_rule="true"), log_df).drop(
            "ss_sold_date"
        )
    insert_variant, update_variant = _get_fingerprint_variants(entity)
    log_df = log_df.withColumn("insert_hash", insert_variant.attribute_hash())
    return transform_changes(
        replace(update_variant, quality_rule="true"), log_df, "insert_hash"
    )


def _get_fingerprint_variants(entity: Entity) -> list[Entity]:
    """Return two copies of the entity, with the legacy hash inputs for inserts and for updates."""
    return [
        replace(
            entity, tracked=tuple(overrides.get(expr, expr) for expr in entity.tracked)
        )
        for overrides in FINGERPRINT_OVERRIDES[entity]
    ]


def _build_scd2_tables(
    loaded: LoadedTables, entity: Entity, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    silver_df = checkpoint(loaded.silver(entity))
    deduplicated_df = classify_changes(
        silver_df, deduplicate_changes(changes, entity.key), entity.key
    )
    stored_hash = F.when(
        F.col("change_kind") == "insert", F.col("insert_hash")
    ).otherwise(F.col("attribute_hash"))
    deduplicated_df = checkpoint(
        deduplicated_df.withColumn("attribute_hash", stored_hash).drop("change_kind")
    )
    change_feed_df = checkpoint(
        drop_noop_changes(classify_changes(silver_df, deduplicated_df, entity.key))
    )

    dimension_df = to_dimension(entity, silver_df)
    versions_df = merge_scd2(
        dimension_df,
        _close_without_reopening(dimension_df, change_feed_df, entity.key),
        entity.key,
    )
    return apply_classified_changes(silver_df, change_feed_df, entity.key), versions_df


def _close_without_reopening(
    dimension_df: DataFrame, change_feed_df: DataFrame, key: list[str]
) -> DataFrame:
    """Mark a change as a delete if the legacy merge would leave its key without a current version.

    Some changes determine that state on their own. Each subsequent hash change toggles it, closing
    the current version if there is one and opening a new version otherwise.
    """
    arrival_window = Window.partitionBy(*key).orderBy(*ARRIVAL_ORDER_COLUMNS)
    row_number = F.row_number().over(arrival_window)
    known_closed_state = (
        F.when(F.col("change_kind") != "update", F.col("is_deleted"))
        .when(row_number == 1, ~F.col("as_loaded"))
        .when(
            F.col("attribute_hash") == F.lag("attribute_hash").over(arrival_window),
            F.lit(False),
        )
    )
    flagged_df = flag_matching(
        change_feed_df, dimension_df, [*key, "attribute_hash"], "as_loaded"
    )
    flagged_df = flagged_df.withColumns(
        {"number": row_number, "parity": row_number + known_closed_state.cast("int")}
    )
    is_closed = (
        F.last("parity", ignorenulls=True).over(arrival_window) + F.col("number")
    ) % 2 == 1
    return flagged_df.withColumn("is_deleted", is_closed)


def _build_item_tables(
    loaded: LoadedTables, entity: Entity, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    silver_df = checkpoint(
        merge_soft_delete(
            loaded.silver(entity), deduplicate_changes(changes, entity.key), entity.key
        )
    )
    return silver_df, silver_df.drop("is_deleted")


def _build_sales_tables(
    loaded: LoadedTables, entity: Entity, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    line_changes_df = checkpoint(deduplicate_changes(changes, entity.key))
    candidates_df, non_candidates_df = split_by_bloom_filter(
        loaded.silver(entity), line_changes_df, _TICKET_KEY
    )
    matched_df = matching(candidates_df, line_changes_df, _TICKET_KEY)
    unmatched_df = not_matching(candidates_df, line_changes_df, _TICKET_KEY)
    unmatched_df = unmatched_df.unionByName(non_candidates_df)
    silver_df, fact_df = _merge_by_ticket(
        checkpoint(matched_df), line_changes_df, loaded.parents()
    )
    return unmatched_df.unionByName(silver_df), to_fact(
        drop_orphan_lines(unmatched_df, loaded.parents())
    ).unionByName(fact_df)


def _merge_by_ticket(
    sales_df: DataFrame, line_changes_df: DataFrame, parents: Parents
) -> tuple[DataFrame, DataFrame]:
    """Merge changes into the loaded silver `sales_df` on ticket number, and return the silver and fact rows."""
    # The first batch to add a ticket inserts all its lines. Later changes apply to the whole ticket.
    new_lines_df = not_matching(live(line_changes_df), sales_df, _TICKET_KEY)
    line_changes_df = lookup_join(
        line_changes_df,
        new_lines_df.groupBy(*_TICKET_KEY).agg(F.min("effective_ts").alias("new_at")),
        _TICKET_KEY,
    )
    inserted_df = live(line_changes_df).filter("effective_ts = new_at")
    target_df = sales_df.unionByName(checkpoint(SALES.silver.pad(inserted_df)))
    ticket_changes_df = checkpoint(
        deduplicate_changes(
            line_changes_df.filter("new_at IS NULL OR effective_ts > new_at").drop(
                "new_at"
            ),
            _TICKET_KEY,
        )
    )
    change_feed_df = checkpoint(
        drop_noop_changes(
            classify_changes(
                target_df.drop("ss_sold_date"), ticket_changes_df, _TICKET_KEY
            )
        )
    )
    silver_df = checkpoint(
        merge_soft_delete(target_df, change_feed_df, _TICKET_KEY, insert=False)
    )

    # Tickets that remain in the fact table keep their row count. Inserted or reinserted ones get all their silver lines.
    fact_df = to_fact(drop_orphan_lines(sales_df, parents))
    tickets_to_insert = (
        inserted_df,
        change_feed_df.filter("is_deleted"),
        not_matching(change_feed_df, fact_df, _TICKET_KEY),
    )
    tickets_to_insert = checkpoint(
        union_all(df.select(*_TICKET_KEY) for df in tickets_to_insert)
    )
    latest_df = to_fact(get_latest_changes(change_feed_df, _TICKET_KEY))
    update_all = Update(from_source(SALES.gold.columns))
    updated_df = merge_rows(
        not_matching(fact_df, tickets_to_insert, _TICKET_KEY),
        latest_df,
        _TICKET_KEY,
        [update_all],
    )
    return silver_df, updated_df.unionByName(
        to_fact(matching(silver_df, tickets_to_insert, _TICKET_KEY))
    )


def run_legacy_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write silver and gold using the legacy merge behavior, and summarize the eight tables."""
    warehouse = Warehouse(spark, root)
    loaded = LoadedTables(spark, data_dir, stage)

    def write_tables(entity: Entity) -> None:
        writes = zip(
            (warehouse.silver(entity), warehouse.gold(entity)),
            build_legacy_tables(loaded, entity),
            strict=True,
        )
        run_concurrently(spark, (partial(table.replace, df) for table, df in writes))

    run_concurrently(spark, (partial(write_tables, entity) for entity in ENTITIES))
    return active_totals(warehouse)


def migration_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy and new gold tables, counting matching, legacy-only and new-only rows per table.

    Attribute hashes are excluded from the comparison because they differ by design.
    """
    refreshed = RefreshedTables(spark, data_dir, stage)

    def reconcile(entity: Entity) -> DataFrame:
        _, legacy_df = build_legacy_tables(refreshed.loaded, entity)
        columns = [
            column for column in entity.gold.columns if column != "attribute_hash"
        ]
        combined_df = legacy_df.selectExpr(*columns, "true AS is_old").union(
            refreshed.gold(entity).selectExpr(*columns, "false")
        )
        counts_df = combined_df.groupBy(*columns).agg(
            F.expr("count_if(is_old) AS old"), F.expr("count_if(NOT is_old) AS new")
        )
        matched_count = F.least("old", "new")
        return counts_df.select(
            F.lit(entity.gold.name).alias("table_name"),
            total(matched_count).alias("equal_rows"),
            total(F.col("old") - matched_count).alias("only_old"),
            total(F.col("new") - matched_count).alias("only_new"),
        )

    return union_all(
        run_concurrently(spark, (partial(reconcile, entity) for entity in ENTITIES))
    )


def legacy_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load, insert and update hashes a legacy warehouse may hold for each customer and store row."""
    loaded = LoadedTables(spark, data_dir)

    def compute_hashes(entity: Entity) -> DataFrame:
        valid_df = loaded.bronze(entity).filter(entity.quality_rule)
        hashes = (
            variant.attribute_hash()
            for variant in (entity, *_get_fingerprint_variants(entity))
        )
        column_names = (
            "entity",
            "entity_id",
            "load_hash",
            "insert_hash",
            "update_hash",
        )
        return valid_df.select(F.lit(entity.name), *entity.bronze_key, *hashes).toDF(
            *column_names
        )

    return union_all(map(compute_hashes, FINGERPRINT_OVERRIDES))
