"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.totals import money_total
from tillhouse.model.entities import SALES
from tillhouse.plans.layers import LoadedTables
from tillhouse.reports.sales import with_sale_date
from tillhouse.session import checkpoint, run_concurrently

_RFM_COLUMNS = ("recency_days", "ticket_count", "paid_total")
# Keep the lowest-cost initialization. k-means|| alone can waste a cluster on one outlier walk-in account.
_INIT_MODES = ("k-means||", "random", "random")


def compute_rfm(sales: DataFrame) -> DataFrame:
    """Compute each buyer's recency (days before the latest sale overall), ticket count and total paid."""
    customers = (
        with_sale_date(sales)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_day"),
            F.count_distinct("ticket_number").alias("ticket_count"),
            money_total("paid_amount").alias("paid_total"),
        )
    )
    customers = checkpoint(customers)
    as_of_date = customers.agg(F.max("last_day")).first()[0]
    recency = F.datediff(F.lit(as_of_date).cast("date"), "last_day")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_COLUMNS
    )


def segment_customers(
    customers: DataFrame, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a zero-based `segment`. Features are log-transformed and standardized so big spenders do not dominate."""
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", F.lit(0))
    scaled = [
        (col - mean) / stddev
        for col, mean, stddev in zip(log_cols, means, stddevs, strict=True)
        if stddev
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = (
        KMeans(
            k=segments,
            initMode=mode,
            seed=seed + i,
            maxIter=100,
            tol=0.01,
            predictionCol="segment",
        )
        for i, mode in enumerate(_INIT_MODES)
    )
    models = run_concurrently(
        customers.sparkSession,
        (partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value."""
    return segment_customers(
        compute_rfm(LoadedTables(spark, data_dir).gold(SALES)), segments
    )
