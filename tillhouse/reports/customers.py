"""Customer reports: lifetime value, cohort retention and identity resolution."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.totals import money_total
from tillhouse.model.entities import CUSTOMER, SALES
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.plans.layers import LoadedTables
from tillhouse.sources.inputs import Inputs


def customer_values(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize each customer's purchases and assign a spend decile (1 is highest)."""
    # Union the customers with the sale lines instead of joining, so customers without sales also get a row.
    combined = fact.unionByName(
        customers.select("customer_id"), allowMissingColumns=True
    )
    visits = combined.groupBy("customer_id", "ticket_number", "store_id").agg(
        F.min("sold_at").alias("first"),
        F.max("sold_at").alias("last"),
        F.sum("paid_amount").alias("paid"),
    )
    summary = visits.groupBy("customer_id").agg(
        F.min("first").alias("first_sold_at"),
        F.max("last").alias("last_sold_at"),
        F.count_distinct("ticket_number").alias("ticket_count"),
        F.count_distinct("store_id").alias("store_count"),
        money_total("paid").alias("paid_total"),
    )
    ranked, customer_count = add_row_numbers(
        summary, [F.desc("paid_total"), "customer_id"], "position"
    )
    return ranked.selectExpr(
        *summary.columns,
        f"int(10 * position div {max(customer_count, 1)} + 1) AS value_decile",
    )


def cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first sale."""
    first_month = F.trunc(F.min("created_date"), "month")
    cohorts = (
        customers.groupBy("customer_id").agg(first_month.alias("cohort_month")).dropna()
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    purchase_months = fact.select("customer_id", "sale_year", "sale_month").distinct()
    months_since = F.expr(
        "12 * (sale_year - year(cohort_month)) + sale_month - month(cohort_month)"
    )
    active_counts = (
        lookup_join(purchase_months, cohorts, ["customer_id"], "inner")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .filter("months_since >= 0")
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group raw customer accounts that are transitively connected by shared emails or logins.

    Each account is linked only to the lowest account ID with the same email or login, so a widely
    shared value adds one edge per account rather than one per pair.
    """
    email = _normalize_identifier("c_email_address")
    login = _normalize_identifier("c_login")
    identifiers = F.array(
        F.when(email.contains("@"), email), F.when(login != "", login)
    )
    accounts = customers.filter("c_customer_sk IS NOT NULL").withColumnRenamed(
        "c_customer_sk", "customer_id"
    )
    account_identifiers = accounts.select(
        "customer_id", F.posexplode(identifiers).alias("kind", "trait")
    ).dropna()
    id_ranges = account_identifiers.groupBy("kind", "trait").agg(
        F.min("customer_id").alias("first"), F.max("customer_id").alias("last")
    )
    edges = lookup_join(
        account_identifiers,
        id_ranges.filter("first < last"),
        ["kind", "trait"],
        "inner",
    ).select("customer_id", "first")

    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = (
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "customer_id"))
    return lookup_join(grouped, group_sizes, ["group_id"]).fillna({"group_size": 1})


def _normalize_identifier(column: str) -> Column:
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's first and last purchase, frequency, spend and value decile."""
    loaded = LoadedTables(spark, data_dir)
    return customer_values(loaded.gold(SALES), loaded.keys(CUSTOMER))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what share of each monthly customer cohort buys in each later month."""
    loaded = LoadedTables(spark, data_dir)
    return cohort_retention(loaded.gold(SALES), loaded.silver(CUSTOMER))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that belong to the same person by transitively matching emails and logins."""
    return resolve_identities(Inputs(spark, data_dir).read(CUSTOMER.source))
