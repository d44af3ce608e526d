"""Consistency checks for the tables maintained by the incremental refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.totals import money_total
from tillhouse.model.entities import CUSTOMER, SALES, STORE
from tillhouse.model.schemas import SALE_REQUESTS
from tillhouse.operators.changes import CHANGE_ID_COLUMNS
from tillhouse.operators.joins import lookup_join, matching, not_matching, union_all
from tillhouse.operators.soft_delete import live
from tillhouse.operators.timelines import timeline_faults
from tillhouse.plans.layers import Parents, RefreshedTables, flag_has_parents, to_fact
from tillhouse.reports.receipts import parse_receipt_entries
from tillhouse.session import checkpoint


def reload_drift(lines: DataFrame, parents: Parents) -> DataFrame:
    """Return the stores and months where the fact table contains silver `lines` whose parents are soft-deleted."""
    fact_df = to_fact(lines)
    for entity, parent_df in parents.items():
        status_df = parent_df.groupBy(*entity.key).agg(
            F.bool_or(~F.col("is_deleted")).alias(f"{entity.name}_lives")
        )
        fact_df = lookup_join(fact_df, status_df, entity.key, "inner")
    all_parents_active = F.expr(
        " AND ".join(f"{entity.name}_lives" for entity in parents)
    )
    monthly_df = fact_df.groupBy("store_id", "sale_year", "sale_month").agg(
        F.count("*").alias("kept_lines"),
        F.count_if(all_parents_active).alias("rebuilt_lines"),
        money_total("paid_amount").alias("kept_paid"),
        money_total(F.when(all_parents_active, F.col("paid_amount"))).alias(
            "rebuilt_paid"
        ),
    )
    return monthly_df.filter("kept_lines <> rebuilt_lines")


def missing_parents(lines: DataFrame, parents: Parents) -> DataFrame:
    """Return unmatched foreign keys in active silver `lines`, with the lines and revenue omitted from the fact table."""
    parent_key = ["entity", "parent_id"]
    foreign_keys = [f"{entity.key[0]} AS {entity.name}" for entity in parents]
    referenced_keys_df = (
        live(lines)
        .selectExpr("paid_amount", *foreign_keys)
        .unpivot("paid_amount", None, *parent_key)
        .groupBy(*parent_key)
        .agg(
            F.count("*").alias("line_count"),
            money_total("paid_amount").alias("paid_total"),
        )
    )
    existing_keys_df = union_all(
        df.select(F.lit(entity.name), *entity.key).toDF(*parent_key)
        for entity, df in parents.items()
    )
    return not_matching(referenced_keys_df, existing_keys_df, parent_key)


def trace_tickets(
    tickets_df: DataFrame, log_df: DataFrame, lines: DataFrame, parents: Parents
) -> DataFrame:
    """Return the change log, silver and fact row counts for each `ticket_id`, and the last stage it reached."""
    keys_df = checkpoint(
        tickets_df.select(F.col("ticket_id").alias("ticket_number")).dropna().distinct()
    )
    changes_df = log_df.selectExpr(
        "ss_ticket_number AS ticket_number", *CHANGE_ID_COLUMNS
    )
    logged_df = matching(changes_df, keys_df, keys_df.columns).distinct()
    silver_df = flag_has_parents(
        matching(live(lines), keys_df, keys_df.columns), parents
    ).select("ticket_number", "has_parents")
    counts_df = (
        union_all([keys_df, logged_df, silver_df], pad=True)
        .groupBy(F.col("ticket_number").alias("ticket_id"))
        .agg(
            F.count("change_seq").alias("log_changes"),
            F.count("has_parents").alias("silver_lines"),
            F.count_if("has_parents").alias("fact_lines"),
        )
    )
    last_stage = (
        F.when(F.col("fact_lines") > 0, "fact")
        .when(F.col("silver_lines") > 0, "silver")
        .when(F.col("log_changes") > 0, "log")
        .otherwise("nowhere")
    )
    return counts_df.withColumn("reached", last_stage)


def scd2_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and stores with zero or multiple current versions, overlapping versions or gaps."""
    tables = RefreshedTables(spark, data_dir)
    versions_df = union_all(
        tables.gold(entity).selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.key[0]} AS entity_id",
            "from_dt",
            "to_dt",
            "current_flag",
        )
        for entity in (CUSTOMER, STORE)
    )
    faults_df = timeline_faults(versions_df, ["entity", "entity_id"])
    return faults_df.filter("current_count <> 1 OR overlap_pairs > 0 OR gap_count > 0")


def refresh_reload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incrementally refreshed fact table with a rebuild from active silver rows, by store and month."""
    tables = RefreshedTables(spark, data_dir)
    return reload_drift(tables.silver(SALES), tables.parents())


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or null parent keys that exclude valid lines from the fact table after applying all changes."""
    tables = RefreshedTables(spark, data_dir)
    return missing_parents(tables.silver(SALES), tables.parents())


def trace_receipts_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every ticket on the receipts of processed requests and report the last layer it reached."""
    tables = RefreshedTables(spark, data_dir)
    inputs = tables.loaded.inputs
    tickets_df = parse_receipt_entries(inputs.read(SALE_REQUESTS))
    return trace_tickets(
        tickets_df, inputs.read(SALES.log), tables.silver(SALES), tables.parents()
    )
