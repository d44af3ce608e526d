"""Sketch-based reports for metrics whose exact computation would shuffle or sort the entire fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.totals import money_total
from tillhouse.model.entities import SALES
from tillhouse.plans.layers import LoadedTables
from tillhouse.reports.sales import with_sale_date

# 2^13 HyperLogLog registers give a standard error of 1.1 percent.
HLL_PRECISION = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def active_customers(fact: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and year. Rollups merge the sketches instead of rescanning sale lines."""
    sketch = F.hll_sketch_agg("customer_id", HLL_PRECISION)
    sketches = (
        with_sale_date(fact)
        .groupBy("store_id", "sale_year")
        .agg(F.count("*").alias("lines"), sketch.alias("buyers"))
    )
    rollup_level = F.get(
        F.lit(["store_year", "store", "year", "total"]), F.grouping_id().cast("int")
    )
    estimates = sketches.cube("store_id", "sale_year").agg(
        rollup_level.alias("rollup_level"),
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )
    return estimates.select(
        "rollup_level", "store_id", "sale_year", "line_count", "approx_customers"
    )


def ticket_value_quantiles(fact: DataFrame) -> DataFrame:
    """Return the ticket count and approximate ticket value quantiles for each store."""
    lines = fact.filter("ticket_number IS NOT NULL")
    tickets = lines.groupBy("store_id", "ticket_number").agg(
        money_total("paid_amount").alias("value")
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    store_stats = tickets.groupBy("store_id").agg(
        F.count("*").alias("ticket_count"), estimates.alias("estimates")
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return store_stats.selectExpr("store_id", "ticket_count", *quantile_exprs)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buying customers per store and year, per store, per year and overall."""
    return active_customers(LoadedTables(spark, data_dir).gold(SALES))


def approx_ticket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ticket value for each store."""
    return ticket_value_quantiles(LoadedTables(spark, data_dir).gold(SALES))
