"""Quarantine and reconciliation of the raw sale lines that the load excludes from the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.totals import money_total
from tillhouse.model.entities import DIMENSIONS, SALES
from tillhouse.model.schemas import DATE_DIM, STRING, define_schema
from tillhouse.operators.joins import flag_matching
from tillhouse.plans.layers import LoadedTables
from tillhouse.sources.layouts import key_range_layout
from tillhouse.sources.warehouse import Warehouse

# (layer, reason, SQL predicate) for each rule, in the order the load applies them.
REJECTION_RULES = (
    ("bronze", "null_customer", "ss_customer_sk IS NULL"),
    ("bronze", "unknown_customer", "NOT has_customer"),
    ("silver", "null_item", "ss_item_sk IS NULL"),
    ("silver", "null_price", "ss_sales_price IS NULL"),
    ("silver", "bad_quantity", "(ss_quantity > 0) IS NOT TRUE"),
    ("gold", "unknown_item", "NOT has_item"),
    ("gold", "null_store", "ss_store_sk IS NULL"),
    ("gold", "unknown_store", "NOT has_store"),
)

REJECTED_SALES = define_schema(
    "rejected_sales", layer=STRING, reason=STRING, **SALES.source.fields
)


def apply_rejection_rules(tables: LoadedTables) -> DataFrame:
    """Tag each raw sale line with the `layer` and `reason` of its first rejection; both are null for valid lines."""
    df = tables.inputs.read(SALES.source)
    for entity in DIMENSIONS:
        foreign_key = SALES.renamed[entity.key[0]]
        df = flag_matching(
            df,
            tables.keys(entity).toDF(foreign_key),
            [foreign_key],
            f"has_{entity.name}",
        )
    layer_sql = " ".join(
        f"WHEN {predicate} THEN '{layer}'" for layer, _, predicate in REJECTION_RULES
    )
    reason_sql = " ".join(
        f"WHEN {predicate} THEN '{reason}'" for _, reason, predicate in REJECTION_RULES
    )
    return df.selectExpr(
        f"CASE {layer_sql} END AS layer",
        f"CASE {reason_sql} END AS reason",
        *SALES.source.columns,
    )


def quarantine_rejected_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the full record of every rejected sale line, and list each with its layer and reason."""
    quarantine = Warehouse(spark, root).table(
        "quarantine", REJECTED_SALES, key_range_layout("ss_ticket_number")
    )
    quarantine.replace(
        apply_rejection_rules(LoadedTables(spark, data_dir)).filter(
            "reason IS NOT NULL"
        )
    )
    keys = ("ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_store_sk")
    return quarantine.read().select(
        "layer", "reason", *keys, "ss_quantity", "ss_sales_price", "ss_net_paid"
    )


def sales_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly line counts and net paid totals across the extract, bronze, silver and the fact table."""
    tables = LoadedTables(spark, data_dir)
    dates_df = tables.inputs.read(DATE_DIM)
    months_df = dates_df.selectExpr(
        "d_date_sk AS ss_sold_date_sk", "trunc(d_date, 'month') AS sale_month"
    )
    rejection_layer = F.coalesce("layer", F.lit("nowhere"))
    stage_filters = {
        "source": F.lit(True),
        "bronze": rejection_layer != "bronze",
        "silver": rejection_layer.isin("gold", "nowhere"),
        "fact": rejection_layer == "nowhere",
    }
    measures = []
    for stage, in_stage in stage_filters.items():
        net_paid = money_total(F.when(in_stage, F.col("ss_net_paid")))
        measures += [
            F.count_if(in_stage).alias(f"{stage}_lines"),
            net_paid.alias(f"{stage}_paid"),
        ]
    return (
        apply_rejection_rules(tables)
        .join(months_df, "ss_sold_date_sk", "left")
        .groupBy("sale_month")
        .agg(*measures)
    )
