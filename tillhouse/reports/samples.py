"""Samples of the extracts, for building small test warehouses."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.entities import CUSTOMER, SALES
from tillhouse.operators.sampling import sample_by_key, sample_exactly, sample_percent
from tillhouse.plans.layers import filter_sales_by_customers, to_bronze
from tillhouse.plans.load import Sample
from tillhouse.sources.inputs import Inputs


def sample_customer_cohort(
    spark: SparkSession,
    data_dir: str,
    percent: float = Sample.customer_percent,
    seed: int = Sample.seed,
) -> DataFrame:
    """Sample a customer cohort deterministically across runs and clusters. A larger percentage yields a superset."""
    inputs = Inputs(spark, data_dir)
    return to_bronze(
        CUSTOMER,
        sample_by_key(inputs.read(CUSTOMER.source), "c_customer_sk", percent, seed),
        inputs,
    )


def sample_sales_lines(
    spark: SparkSession,
    data_dir: str,
    percent: float = Sample.sales_percent,
    seed: int | None = None,
) -> DataFrame:
    """Sample a percentage of known customers' sale lines and resolve date and time. Only sampled lines are joined."""
    inputs = Inputs(spark, data_dir)
    sampled = sample_percent(inputs.read(SALES.source), percent, seed)
    return to_bronze(
        SALES, filter_sales_by_customers(inputs.read(CUSTOMER.source), sampled), inputs
    )


def sample_n_customers(
    spark: SparkSession,
    data_dir: str,
    count: int | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Randomly sample exactly `count` customer rows, by default 3 percent of the total, rounded up."""
    customers = Inputs(spark, data_dir).read(CUSTOMER.source)
    population_size = customers.count()
    count = (
        math.ceil(population_size * Sample.customer_percent / 100)
        if count is None
        else count
    )
    return sample_exactly(customers, count, seed, population_size)
