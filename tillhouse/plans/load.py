"""Full load: extracts to bronze, bronze tables to silver, and silver tables to the star schema.

The jobs at the end of this module take an input directory and an optional warehouse root. If no root is
given, they write to a new directory in shared scratch storage.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.entities import (
    CUSTOMER,
    DIMENSIONS,
    ENTITIES,
    ITEM,
    SALES,
    STORE,
    Entity,
)
from tillhouse.model.schemas import EXTRACTS
from tillhouse.operators.sampling import sample_by_key, sample_percent
from tillhouse.plans.journal import read_initial_silver
from tillhouse.plans.layers import (
    UNCHECKED_IN_BRONZE,
    LoadedTables,
    flag_has_parents,
    filter_sales_by_customers,
    to_bronze,
    to_dimension,
    to_fact,
    to_silver,
)
from tillhouse.plans.summaries import row_counts
from tillhouse.session import run_concurrently, staging
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse, WarehouseNotLoaded


@dataclass(frozen=True)
class Sample:
    """Sampling settings for a load: a deterministic sample of customers and a percentage of their sales lines."""

    customer_percent: float = 3
    sales_percent: float = 1
    seed: int = 25


def load_warehouse(
    warehouse: Warehouse, inputs: Inputs, sample: Sample | None = None
) -> None:
    """Build all twelve tables, overwriting existing ones. Nothing is written if an extract fails schema validation."""
    inputs.check(*EXTRACTS)

    def load_bronze_and_silver_sales() -> None:
        load_bronze(warehouse, inputs, SALES, sample)
        load_silver(warehouse, SALES)

    spark = warehouse.spark
    with warehouse.loading():
        # Load the dimensions first, because sales are filtered by the bronze customer table.
        run_concurrently(
            spark,
            (
                partial(load_bronze, warehouse, inputs, entity, sample)
                for entity in DIMENSIONS
            ),
        )
        run_concurrently(
            spark,
            (
                load_bronze_and_silver_sales,
                *(
                    partial(_load_silver_and_dimension, warehouse, entity)
                    for entity in DIMENSIONS
                ),
            ),
        )
        load_fact(warehouse, UNCHECKED_IN_BRONZE)


def rebuild_warehouse(warehouse: Warehouse) -> None:
    """Rebuild silver and gold from the bronze tables without rereading the extracts. This resets SCD Type 2 history.

    Later refreshes skip changes already merged into bronze, and completed requests remain completed.
    """
    if missing := [
        entity.name for entity in ENTITIES if not warehouse.bronze(entity).exists()
    ]:
        raise WarehouseNotLoaded(
            f"{warehouse.root} has no bronze table for {', '.join(missing)}."
        )
    with warehouse.loading(keep_bronze=True):
        run_concurrently(
            warehouse.spark,
            (
                partial(_load_silver_and_dimension, warehouse, entity)
                for entity in ENTITIES
            ),
        )
        load_fact(warehouse)


def _load_silver_and_dimension(warehouse: Warehouse, entity: Entity) -> None:
    load_silver(warehouse, entity)
    if entity in DIMENSIONS:
        load_dimension(warehouse, entity)


def create_warehouse(warehouse: Warehouse) -> None:
    """Create twelve empty tables, for a warehouse that will be populated only from change logs."""
    tables = [table for layer in warehouse.layers().values() for table in layer]
    with warehouse.loading():
        run_concurrently(warehouse.spark, (table.clear for table in tables))


def ensure_silver(warehouse: Warehouse, loaded: LoadedTables, entity: Entity) -> None:
    """Load a silver table directly from the extracts if it does not exist."""
    if not warehouse.silver(entity).exists():
        warehouse.silver(entity).replace(
            loaded.silver(entity), clustered=entity is SALES
        )


def ensure_bronze(warehouse: Warehouse, inputs: Inputs, entity: Entity) -> None:
    """Load a bronze table if it does not exist."""
    if not warehouse.bronze(entity).exists():
        load_bronze(warehouse, inputs, entity)


def load_bronze(
    warehouse: Warehouse, inputs: Inputs, entity: Entity, sample: Sample | None = None
) -> None:
    """Build a bronze table from its extract. Sales are filtered to the customers already in bronze."""
    raw_df = inputs.read(entity.source)
    if sample and entity is CUSTOMER:
        raw_df = sample_by_key(
            raw_df, "c_customer_sk", sample.customer_percent, sample.seed
        )
    if sample and entity is SALES:
        # Rows are sampled independently, so sampling before the joins is equivalent and much cheaper.
        raw_df = sample_percent(raw_df, sample.sales_percent)
    with staging(warehouse.spark) as stage:
        if entity is SALES:
            raw_df = filter_sales_by_customers(
                warehouse.bronze(CUSTOMER).read(), raw_df, None if sample else stage
            )
        warehouse.bronze(entity).replace(
            to_bronze(entity, raw_df, inputs), clustered=not sample
        )


def load_silver(warehouse: Warehouse, entity: Entity) -> None:
    """Build a silver table from its bronze table without a shuffle, carrying over the offsets of applied changes."""
    bronze = warehouse.bronze(entity)
    warehouse.silver(entity).replace(
        to_silver(entity, bronze.read()), bronze.marks, clustered=True
    )


def load_dimension(warehouse: Warehouse, entity: Entity) -> None:
    """Build a dimension from the initial silver snapshot. The next merge applies any later changes."""
    warehouse.gold(entity).replace(
        to_dimension(entity, read_initial_silver(warehouse, entity)), clustered=True
    )


def load_fact(
    warehouse: Warehouse, dimensions_to_check: Sequence[Entity] = DIMENSIONS
) -> None:
    """Build the fact table from silver, quarantining lines missing a parent in `dimensions_to_check` in the same pass."""
    parents = {
        entity: warehouse.silver(entity).read() for entity in dimensions_to_check
    }
    offsets = {
        name: offset
        for entity in ENTITIES
        for name, offset in warehouse.silver(entity).marks.items()
    }
    with staging(warehouse.spark) as stage:
        flagged_df = flag_has_parents(
            to_fact(warehouse.silver(SALES).read()), parents, stage
        )
        warehouse.gold(SALES).replace_split(
            flagged_df, "has_parents", warehouse.waiting_lines(), offsets
        )


def full_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the whole warehouse from the six extracts and return row counts for its twelve tables."""
    warehouse = Warehouse(spark, root)
    load_warehouse(warehouse, Inputs(spark, data_dir))
    return row_counts(warehouse)


def full_load_sampled(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    customer_percent: float = Sample.customer_percent,
    sales_percent: float = Sample.sales_percent,
    seed: int = Sample.seed,
) -> DataFrame:
    """Build a small, referentially consistent warehouse from a sample of customers and a sample of their sales."""
    warehouse = Warehouse(spark, root)
    load_warehouse(
        warehouse,
        Inputs(spark, data_dir),
        Sample(customer_percent, sales_percent, seed),
    )
    return row_counts(warehouse)


# Each job below builds one table directly from the extracts. For an incrementally refreshed warehouse,
# run a full load instead, so that its tables and journals stay in sync.


def bronze_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load raw customers into bronze with their first sale date."""
    return _load_table(
        Warehouse(spark, root).bronze(CUSTOMER), data_dir, LoadedTables.bronze, CUSTOMER
    )


def bronze_item(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the raw item catalogue into bronze with its declared schema."""
    return _load_table(
        Warehouse(spark, root).bronze(ITEM), data_dir, LoadedTables.bronze, ITEM
    )


def bronze_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load raw stores into bronze with their closing date."""
    return _load_table(
        Warehouse(spark, root).bronze(STORE), data_dir, LoadedTables.bronze, STORE
    )


def bronze_store_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the raw sales lines of known customers into bronze with their date and time."""
    return _load_table(
        Warehouse(spark, root).bronze(SALES), data_dir, LoadedTables.bronze, SALES
    )


def silver_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load cleaned customers into silver with their key, attribute hash and a hash in place of the email."""
    return _load_table(
        Warehouse(spark, root).silver(CUSTOMER), data_dir, LoadedTables.silver, CUSTOMER
    )


def silver_item(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load cleaned items into silver with their key and descriptive columns, renamed to the warehouse schema."""
    return _load_table(
        Warehouse(spark, root).silver(ITEM), data_dir, LoadedTables.silver, ITEM
    )


def silver_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load cleaned stores into silver with their key, attribute hash, name and location."""
    return _load_table(
        Warehouse(spark, root).silver(STORE), data_dir, LoadedTables.silver, STORE
    )


def silver_store_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load valid sales lines into silver with their sale timestamp."""
    return _load_table(
        Warehouse(spark, root).silver(SALES), data_dir, LoadedTables.silver, SALES
    )


def gold_dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Seed the customer dimension with one current version per customer, valid from their first sale."""
    return _load_table(
        Warehouse(spark, root).gold(CUSTOMER), data_dir, LoadedTables.gold, CUSTOMER
    )


def gold_dim_item(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Seed the item dimension, which keeps no history (SCD Type 1)."""
    return _load_table(
        Warehouse(spark, root).gold(ITEM), data_dir, LoadedTables.gold, ITEM
    )


def gold_dim_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Seed the store dimension with one current version per store, valid from its opening date."""
    return _load_table(
        Warehouse(spark, root).gold(STORE), data_dir, LoadedTables.gold, STORE
    )


def gold_fact_store_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the sales fact table: valid lines with a known customer, item and store, plus date and time parts."""
    return _load_table(
        Warehouse(spark, root).gold(SALES), data_dir, LoadedTables.gold, SALES
    )


def _load_table(
    table: Table,
    data_dir: str,
    build_layer: Callable[[LoadedTables, Entity], DataFrame],
    entity: Entity,
) -> DataFrame:
    with staging(table.spark) as stage:
        table.replace(build_layer(LoadedTables(table.spark, data_dir, stage), entity))
    return table.read()
