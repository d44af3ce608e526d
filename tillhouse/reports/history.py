"""Point-in-time reports on the SCD Type 2 dimensions."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_literal
from tillhouse.functions.totals import money_total
from tillhouse.model.entities import CUSTOMER, STORE, Entity
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.timelines import as_of_join
from tillhouse.operators.versions import filter_as_of
from tillhouse.plans.layers import RefreshedTables, fact_of
from tillhouse.session import run_concurrently, stage


def with_customer_version(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Join known customers' sales to the customer version valid at the time of sale, breaking ties by lowest hash."""
    lines = fact.select(
        "ticket_number", "item_id", "customer_id", "sold_at", "paid_amount"
    )
    versions = customers.withColumn(
        "version", F.struct("attribute_hash", "from_dt", "preferred_cust_flag")
    )
    return as_of_join(
        lines, versions, CUSTOMER.key, "sold_at", "version", known_keys_only=True
    ).select(
        *lines.columns,
        "version.from_dt",
        "version.attribute_hash",
        "version.preferred_cust_flag",
    )


def with_version_counts(
    fact: DataFrame, dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Add to each sale the version count for its key in each given dimension, including expired versions."""
    lines = fact.select(
        "ticket_number",
        "item_id",
        "customer_id",
        "store_id",
        "quantity",
        "paid_amount",
        "sold_at",
    )
    for entity, versions in dimensions.items():
        version_counts = versions.groupBy(*entity.key).agg(
            F.count("*").alias(f"{entity.name}_versions")
        )
        # Staging gives accurate size statistics, so sales are shuffled only if the counts are too large to broadcast.
        lines = lookup_join(lines, stage(version_counts), entity.key)
    return lines


def restate_by_state(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate revenue by the store's state at the time of sale and its current state."""
    lines = fact.select("store_id", "sold_at", "paid_amount")
    historical_totals = (
        as_of_join(
            lines, stores, STORE.key, "sold_at", "store_state", known_keys_only=True
        )
        .groupBy("store_id", F.col("store_state").alias("state_then"))
        .agg(F.count("*").alias("lines"), F.sum("paid_amount").alias("paid"))
    )
    current_states = (
        stores.filter("current_flag")
        .groupBy("store_id")
        .agg(F.min("store_state").alias("state_now"))
    )
    by_state_pair = lookup_join(historical_totals, current_states, STORE.key).groupBy(
        "state_then", "state_now"
    )
    return by_state_pair.agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("store_count"),
        money_total("paid").alias("paid_total"),
    )


def dim_customer_as_of(
    spark: SparkSession, data_dir: str, moment: str = "2024-02-15 00:00:00"
) -> DataFrame:
    """Read the customer dimension as of the given timestamp."""
    return filter_as_of(
        RefreshedTables(spark, data_dir).gold(CUSTOMER),
        timestamp_literal(datetime.fromisoformat(moment)),
    )


def sales_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the customer version valid at the time of sale."""
    return with_customer_version(*_load_sales_and_versions(spark, data_dir, CUSTOMER))


def state_sales_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how revenue shifts between states when attributed to each store's current location."""
    return restate_by_state(*_load_sales_and_versions(spark, data_dir, STORE))


def _load_sales_and_versions(
    spark: SparkSession, data_dir: str, entity: Entity
) -> list[DataFrame]:
    refreshed = RefreshedTables(spark, data_dir)
    return run_concurrently(
        spark,
        (
            partial(fact_of, refreshed, unchecked=entity),
            partial(refreshed.gold, entity),
        ),
    )
