"""Reconciliation of originally reported and restated revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.totals import money_total
from tillhouse.model.entities import SALES
from tillhouse.plans.layers import RefreshedTables

_GROUP_COLUMNS = ["store_id", "sale_year", "sale_month"]
_CAUSES = ("added", "removed", "moved", "corrected")
_CAUSE_EXPR = """CASE
    WHEN ticket_number IS NULL OR NOT was_anywhere THEN 'added'
    WHEN NOT is_anywhere THEN 'removed'
    WHEN was_here AND is_here THEN 'corrected'
    ELSE 'moved'
END"""


def restatement_bridge(loaded_fact: DataFrame, final_fact: DataFrame) -> DataFrame:
    """Compare revenue per store and month between two fact snapshots, breaking down the difference by cause.

    A line is *added* or *removed* if it is in only one snapshot, *corrected* if both have it in the same store and
    month, and *moved* otherwise. Rows with a null ticket number cannot be matched, so they always count as added.
    """
    snapshots = loaded_fact.withColumn("is_final", F.lit(False)).unionByName(
        final_fact.withColumn("is_final", F.lit(True))
    )
    is_final = F.col("is_final")
    paid = F.col("paid_amount")
    lines = snapshots.groupBy(*SALES.key, *_GROUP_COLUMNS).agg(
        money_total(F.when(~is_final, paid)).alias("loaded_paid"),
        money_total(F.when(is_final, paid)).alias("final_paid"),
        F.bool_or(~is_final).alias("was_here"),
        F.bool_or(is_final).alias("is_here"),
    )
    line_window = Window.partitionBy(*SALES.key)
    presence_flags = {
        "was_anywhere": F.bool_or("was_here").over(line_window),
        "is_anywhere": F.bool_or("is_here").over(line_window),
    }
    paid_delta = F.col("final_paid") - F.col("loaded_paid")
    cause_totals = [
        money_total(F.when(F.expr(_CAUSE_EXPR) == cause, paid_delta)).alias(
            f"{cause}_paid"
        )
        for cause in _CAUSES
    ]
    loaded_total, final_total = (
        money_total(name).alias(name) for name in ("loaded_paid", "final_paid")
    )
    return (
        lines.withColumns(presence_flags)
        .groupBy(*_GROUP_COLUMNS)
        .agg(loaded_total, *cause_totals, final_total)
    )


def sales_restatement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each store's monthly revenue since the initial load."""
    refreshed = RefreshedTables(spark, data_dir)
    return restatement_bridge(refreshed.loaded.gold(SALES), refreshed.gold(SALES))
