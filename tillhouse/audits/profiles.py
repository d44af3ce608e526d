"""Single-scan profiling of large tables. Only fixed-size sketches are shuffled, never raw values."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.schemas import SRC_STORE_SALES
from tillhouse.sources.inputs import Inputs

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# Sketches are merged in two stages, so no single task has to merge a sketch from every scan task.
MERGE_BUCKETS = 256


def find_heavy_hitters(df: DataFrame, columns: list[str], share: float) -> DataFrame:
    """Return non-null values that occur in at least `share` of all rows. Those above 0.75 * `share` may appear too."""
    threshold = 0.75 * share
    top_k = math.ceil(1 / threshold) + 1
    # The sketch's count error is at most 3.5 / max_tracked of the rows, well within the 0.25 * share margin.
    max_tracked = math.ceil(50 / share)
    sketches_df = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", _merge_bucket())
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
            F.count("*").alias("row_count"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("row_count").alias("row_count"),
        )
    )
    top_k_df = sketches_df.selectExpr(
        "column_name", "row_count", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    heavy_hitters_df = top_k_df.filter(
        F.isnotnull("item") & (F.col("count") >= threshold * F.col("row_count"))
    )
    return heavy_hitters_df.selectExpr(
        "column_name", "item AS key_value", "count AS approx_lines"
    )


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Return the exact null count, min and max, and approximate distinct count per column of an all-numeric table."""
    stats = F.array(*(_column_stats(name, dtype) for name, dtype in df.dtypes))
    bucket_stats_df = (
        df.groupBy(_merge_bucket())
        .agg(stats.alias("columns"))
        .select(F.inline("columns"))
    )
    # Add a zero-count row per column so that an empty table still gets a profile.
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"),
        F.lit(0).alias("row_count"),
        F.lit(0).alias("filled"),
    )
    return (
        bucket_stats_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.col("row_count") - F.col("filled")).alias("null_count"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
            ).alias("approx_distinct"),
        )
    )


def _column_stats(name: str, dtype: str) -> Column:
    sketch_input = (
        name
        if dtype in ("int", "bigint")
        else f"IF({name} IS NULL, NULL, xxhash64({name}))"
    )
    return F.expr(f"""struct(
        '{name}' AS column_name,
        count(*) AS row_count,
        count({name}) AS filled,
        CAST(min({name}) AS decimal(21,2)) AS low,
        CAST(max({name}) AS decimal(21,2)) AS high,
        hll_sketch_agg({sketch_input}, {HLL_PRECISION}) AS sketch
    )""")


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the customer, item and store keys that account for a disproportionate share of the raw sale lines."""
    sales_df = Inputs(spark, data_dir).read(SRC_STORE_SALES)
    return find_heavy_hitters(
        sales_df, ["ss_customer_sk", "ss_item_sk", "ss_store_sk"], share
    )


def approx_sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw sales extract before it is loaded."""
    return profile_numeric_columns(Inputs(spark, data_dir).read(SRC_STORE_SALES))
