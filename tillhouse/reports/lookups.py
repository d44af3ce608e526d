"""Spot checks on raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import CUSTOMER
from tillhouse.model.schemas import SALE_REQUESTS, SRC_STORE_SALES
from tillhouse.operators.joins import matching
from tillhouse.operators.numbering import top_n_rows
from tillhouse.plans.layers import LoadedTables
from tillhouse.sources.inputs import Inputs


def ticket_lookup(
    spark: SparkSession, data_dir: str, ticket: int | None = None
) -> DataFrame:
    """Fetch all raw lines of one ticket, by default the latest. The filter is pushed down to the Parquet scan."""
    lines = Inputs(spark, data_dir).read(SRC_STORE_SALES)
    ticket_number = (
        lines.agg(F.max("ss_ticket_number")).scalar() if ticket is None else ticket
    )
    return lines.filter(F.col("ss_ticket_number") == ticket_number)


def sales_of_listed_customers(
    spark: SparkSession, data_dir: str, customers: Sequence[int] | None = None
) -> DataFrame:
    """Fetch the raw sale lines for the given customers, by default those referenced by pending sale requests."""
    inputs = Inputs(spark, data_dir)
    key_cols = (
        "ss_customer_sk",
        "ss_ticket_number",
        "ss_item_sk",
        "ss_store_sk",
        "ss_sold_date_sk",
    )
    lines = inputs.read(SRC_STORE_SALES).select(
        *key_cols, "ss_quantity", "ss_sales_price", "ss_net_paid"
    )
    if customers is not None:
        return lines.filter(F.col("ss_customer_sk").isin(list(customers)))
    requested_customers = (
        inputs.read(SALE_REQUESTS)
        .filter("receipt_json IS NULL")
        .selectExpr("customer_id AS ss_customer_sk")
    )
    return matching(lines, requested_customers, ["ss_customer_sk"])


def newest_customers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Show the most recently created bronze customers. Null dates sort first because those rows most need review."""
    identity_cols = ("c_customer_sk", "c_customer_id", "c_first_name", "c_last_name")
    customers = (
        LoadedTables(spark, data_dir)
        .bronze(CUSTOMER)
        .select(*identity_cols, "c_created_date")
    )
    return top_n_rows(
        customers,
        [F.desc_nulls_first("c_created_date"), *map(F.asc_nulls_last, identity_cols)],
        count,
    )
