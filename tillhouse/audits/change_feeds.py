"""Read-only audits of the change logs and the effect that merging them would have."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.totals import money_total, total
from tillhouse.model.entities import CUSTOMER, DIMENSIONS, ENTITIES, SALES, Entity
from tillhouse.operators.changes import (
    ARRIVAL_ORDER_COLUMNS,
    CHANGE_ID_COLUMNS,
    UPSERT_ACTIONS,
    has_key,
    has_known_action,
    get_latest_changes,
    filter_valid_changes,
)
from tillhouse.operators.joins import lookup_join, matching, not_matching, union_all
from tillhouse.plans.layers import LoadedTables, to_silver_changes
from tillhouse.sources.inputs import Inputs

# Customer fields audited for changes: the external ID and every column in the attribute hash.
AUDITED_FIELDS = ("c_customer_id", *CUSTOMER.tracked)


def compute_feed_health(changes_df: DataFrame) -> DataFrame:
    """Compute daily counts per `entity` from change metadata. `key` must be null if any key component is null."""
    deliveries_df = changes_df.groupBy("entity", "key", *ARRIVAL_ORDER_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    is_valid = F.isnotnull("key") & has_known_action()

    # Pre-aggregate to one row per key and batch for the window. Join back only the rare batches with out-of-order rows.
    batch_key = ["entity", "key", "batch_ts"]
    seq_bounds = (F.min("change_seq").alias("low"), F.max("change_seq").alias("high"))
    seq_ranges_df = changes_df.filter(is_valid).groupBy(*batch_key).agg(*seq_bounds)
    prior_batches = (
        Window.partitionBy("entity", "key")
        .orderBy("batch_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_df = (
        seq_ranges_df.withColumn("reached", F.max("high").over(prior_batches))
        .filter("reached > low")
        .select(*batch_key, "reached")
    )

    return (
        lookup_join(deliveries_df, out_of_order_df, batch_key)
        .groupBy("entity", F.col("batch_ts").cast("date").alias("batch_date"))
        .agg(
            F.sum("copies").alias("delivered_rows"),
            F.count_distinct("batch_ts").alias("batch_count"),
            F.count("*").alias("distinct_rows"),
            F.count_if(F.isnull("key")).alias("null_key_rows"),
            F.count_if(~has_known_action()).alias("stray_action_rows"),
            F.count_if(is_valid & (F.col("reached") > F.col("change_seq"))).alias(
                "overtaken_rows"
            ),
        )
    )


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily health of the four feeds: volume, duplicate deliveries, invalid rows and out-of-order rows."""
    inputs = Inputs(spark, data_dir)

    def read_change_metadata(entity: Entity) -> DataFrame:
        key = F.when(has_key(entity.bronze_key), F.array(*entity.bronze_key))
        return inputs.read(entity.log).select(
            F.lit(entity.name).alias("entity"), key.alias("key"), *ARRIVAL_ORDER_COLUMNS
        )

    return compute_feed_health(union_all(map(read_change_metadata, ENTITIES)))


def net_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pending change for each sales line, along with the line's number of distinct changes."""
    value_columns = [
        column for column in SALES.renamed.values() if column not in SALES.bronze_key
    ]
    changes_df = filter_valid_changes(
        Inputs(spark, data_dir).read(SALES.log), SALES.bronze_key
    )
    changes_df = changes_df.select(
        *SALES.bronze_key,
        *CHANGE_ID_COLUMNS,
        "batch_ts",
        *value_columns,
        "ss_sold_time"
    ).distinct()
    latest_df = get_latest_changes(
        changes_df, SALES.bronze_key, F.count("*").alias("change_count")
    )
    return latest_df.select(*changes_df.columns, "change_count")


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode customer updates into one row per changed field. If `hash_changed` is false, no SCD2 version is created.

    Only updates sent as a DELETE and INSERT pair include a before image. Email addresses appear only as hashes.
    """

    def to_audit_string(field: str) -> Column:
        return (
            F.md5(field) if field == "c_email_address" else F.col(field).cast("string")
        )

    field_values = F.array(*map(to_audit_string, AUDITED_FIELDS))
    row_image = F.struct(
        "batch_ts", CUSTOMER.attribute_hash().alias("hash"), field_values.alias("texts")
    )

    def get_row_image(action: str) -> Column:
        return F.first(
            F.when(F.col("change_action") == action, row_image), ignorenulls=True
        )

    log_df = Inputs(spark, data_dir).read(CUSTOMER.log)
    changes_df = log_df.filter(
        "c_customer_sk IS NOT NULL AND change_action IN ('DELETE', 'INSERT')"
    )
    pairs_df = changes_df.groupBy("change_seq", "c_customer_sk").agg(
        get_row_image("DELETE").alias("old"), get_row_image("INSERT").alias("new")
    )
    fields_df = pairs_df.filter("old IS NOT NULL AND new IS NOT NULL").select(
        "*", F.posexplode(F.lit(list(AUDITED_FIELDS))).alias("field", "field_name")
    )
    return fields_df.selectExpr(
        "change_seq",
        "field_name",
        "c_customer_sk AS customer_id",
        "new.batch_ts",
        "old.texts[field] AS old_value",
        "new.texts[field] AS new_value",
        "old.hash <> new.hash AS hash_changed",
    ).filter("old_value IS DISTINCT FROM new_value")


def preview_merge(
    silver_df: DataFrame, changes_df: DataFrame, key: list[str]
) -> DataFrame:
    """Count the keys with pending changes, and the silver rows they match, for each merge `outcome`."""
    latest_df = get_latest_changes(
        changes_df.select(*key, *ARRIVAL_ORDER_COLUMNS, "is_deleted"), key
    )
    match_counts_df = (
        matching(silver_df.select(*key), changes_df, key)
        .groupBy(*key)
        .agg(F.count("*").alias("matched"))
    )
    is_matched = F.isnotnull("matched")
    outcome = (
        F.when(F.col("is_deleted") & is_matched, "delete")
        .when(F.col("is_deleted"), "ignore")
        .when(is_matched, "update")
        .otherwise("insert")
    )
    agg_exprs = (F.count("*").alias("key_count"), total("matched").alias("target_rows"))
    return (
        latest_df.join(match_counts_df, key, "left")
        .groupBy(outcome.alias("outcome"))
        .agg(*agg_exprs)
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the pending changes and count the keys each silver merge would insert, update, delete or ignore."""
    tables = LoadedTables(spark, data_dir)

    def preview_entity(entity: Entity) -> DataFrame:
        changes_df = to_silver_changes(entity, tables.inputs.read(entity.log))
        return preview_merge(tables.silver(entity), changes_df, entity.key).select(
            F.lit(entity.name).alias("entity"), "*"
        )

    return union_all(map(preview_entity, ENTITIES))


def ticket_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded tickets with unchanged lines that a merge keyed only on ticket number would overwrite or delete."""
    tables = LoadedTables(spark, data_dir)
    changed_keys_df = to_silver_changes(SALES, tables.inputs.read(SALES.log)).select(
        *SALES.key
    )
    lines_df = matching(
        tables.silver(SALES).select(*SALES.key, "paid_amount"),
        changed_keys_df,
        ["ticket_number"],
    )
    combined_df = union_all(
        [
            lines_df.withColumn("is_line", F.lit(True)),
            changed_keys_df.withColumn("is_line", F.lit(False)),
        ],
        pad=True,
    )
    item_totals_df = combined_df.groupBy(*SALES.key).agg(
        F.count_if("is_line").alias("lines"),
        F.sum("paid_amount").alias("paid"),
        F.bool_and("is_line").alias("bystander"),
    )
    ticket_totals_df = item_totals_df.groupBy("ticket_number").agg(
        F.sum("lines").alias("loaded_lines"),
        F.count_if(~F.col("bystander")).alias("changed_items"),
        total(F.when(F.col("bystander"), F.col("lines"))).alias("bystander_lines"),
        money_total(F.when(F.col("bystander"), F.col("paid"))).alias("bystander_paid"),
    )
    return ticket_totals_df.filter("bystander_lines > 0")


def late_parent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long sales changes wait for a late-arriving or missing dimension row (customer, item or store)."""
    tables = LoadedTables(spark, data_dir)
    parent_key = ["entity", "parent_id"]

    def read_upserts(entity: Entity) -> DataFrame:
        return tables.inputs.read(entity.log).filter(
            F.col("change_action").isin(*UPSERT_ACTIONS)
        )

    def tag_with_entity(
        df: DataFrame, entity: Entity, key: list[str], *columns: str
    ) -> DataFrame:
        return df.select(F.lit(entity.name), *key, *columns).toDF(*parent_key, *columns)

    foreign_keys = [
        F.col(SALES.renamed[entity.key[0]]).alias(entity.name) for entity in DIMENSIONS
    ]
    references_df = (
        read_upserts(SALES)
        .select(*ARRIVAL_ORDER_COLUMNS, *foreign_keys)
        .unpivot(list(ARRIVAL_ORDER_COLUMNS), None, *parent_key)
        .dropna()
    )
    loaded_keys_df = union_all(
        tag_with_entity(tables.keys(entity), entity, entity.key)
        for entity in DIMENSIONS
    )
    parent_upserts_df = union_all(
        tag_with_entity(read_upserts(entity), entity, entity.bronze_key, "batch_ts")
        for entity in DIMENSIONS
    )
    first_arrivals_df = parent_upserts_df.groupBy(*parent_key).agg(
        F.min("batch_ts").alias("parent_ts")
    )

    unmatched_df = not_matching(references_df, loaded_keys_df, parent_key)
    delayed_df = lookup_join(unmatched_df, first_arrivals_df, parent_key).filter(
        "parent_ts IS NULL OR parent_ts > batch_ts"
    )
    summary_df = delayed_df.groupBy(*parent_key).agg(
        F.count_distinct(*CHANGE_ID_COLUMNS).alias("waiting_changes"),
        F.min("batch_ts").alias("first_sale_ts"),
        F.min("parent_ts").alias("parent_ts"),
    )
    return summary_df.withColumn(
        "wait_minutes", F.expr("(parent_ts - first_sale_ts) div INTERVAL 1 MINUTE")
    )
