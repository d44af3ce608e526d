"""Data quality checks on the raw extracts: column lengths, duplicate keys and referential integrity."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.model import schemas
from tillhouse.model.entities import DIMENSIONS, ENTITIES, SALES, Entity
from tillhouse.model.schemas import INT, STRING, TableSchema, define_schema
from tillhouse.operators.changes import has_key
from tillhouse.operators.joins import matching, not_matching, union_all
from tillhouse.session import run_concurrently, stage
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# Maps each foreign key of the sales extract to the parent table whose first column it references.
SALES_FOREIGN_KEYS = {
    "ss_customer_sk": schemas.SRC_CUSTOMER,
    "ss_item_sk": schemas.SRC_ITEM,
    "ss_store_sk": schemas.SRC_STORE,
    "ss_sold_date_sk": schemas.DATE_DIM,
    "ss_sold_time_sk": schemas.TIME_DIM,
}

_VIOLATIONS = ArrayType(
    define_schema(
        "violation", column_name=STRING, max_length=INT, actual_length=INT
    ).struct
)


def split_by_length_validity(
    df: DataFrame, schema: TableSchema
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid by the schema's length limits. Invalid rows get a `violations` column."""
    limits = schema.max_lengths.items()
    too_long = (
        " OR ".join(f"length({name}) > {limit}" for name, limit in limits) or "false"
    )
    lengths_sql = ", ".join(
        f"struct('{name}', {limit}, length({name}))" for name, limit in limits
    )
    violations = F.filter(
        F.expr(f"array({lengths_sql})").cast(_VIOLATIONS),
        lambda v: v.actual_length > v.max_length,
    )
    return df.filter(f"({too_long}) IS NOT TRUE"), df.filter(too_long).withColumn(
        "violations", violations
    )


def find_orphan_keys(
    sales_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key values missing from the parent's first column, with their line count and first ticket.

    Sales are aggregated to distinct keys in a single scan, so the anti join runs on keys rather than sale lines.
    """
    fk_df = sales_df.unpivot(
        "ss_ticket_number", list(parents), "column_name", "missing_key"
    ).dropna(subset="missing_key")
    key_counts_df = fk_df.groupBy("column_name", "missing_key").agg(
        F.count("*").alias("line_count"),
        F.min("ss_ticket_number").alias("first_ticket"),
    )
    parent_keys_df = union_all(
        parent.select(F.lit(column), parent[0]).toDF("column_name", "missing_key")
        for column, parent in parents.items()
    )
    return not_matching(key_counts_df, parent_keys_df, parent_keys_df.columns)


def find_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Return each duplicate key with its total (`row_count`) and distinct (`distinct_rows`) row counts."""
    # Staging tells Spark how few keys are duplicated, so it can select their rows without shuffling the whole table.
    duplicate_keys_df = stage(
        df.filter(has_key(key)).groupBy(*key).count().filter("count > 1").drop("count")
    )
    row_counts_df = matching(df, duplicate_keys_df, key).groupBy(*df.columns).count()
    return row_counts_df.groupBy(*key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def conform_declared_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customers, items and stores that conform to their schema, quarantine the rest, and list violations."""
    warehouse = Warehouse(spark, root)
    inputs = Inputs(spark, data_dir)
    inputs.check(*(entity.source for entity in DIMENSIONS))

    def get_quarantine_table(entity: Entity) -> Table:
        schema = define_schema(
            entity.source.name, **entity.source.fields, violations=_VIOLATIONS
        )
        return warehouse.table("quarantine", schema, warehouse.bronze(entity).layout)

    writes = []
    for entity in DIMENSIONS:
        valid_df, invalid_df = split_by_length_validity(
            inputs.read(entity.source), entity.source
        )
        writes += [
            partial(
                warehouse.table(
                    "conformed", entity.source, warehouse.bronze(entity).layout
                ).replace,
                valid_df,
            ),
            partial(get_quarantine_table(entity).replace, invalid_df),
        ]
    run_concurrently(spark, writes)
    return union_all(
        get_quarantine_table(entity)
        .read()
        .selectExpr(
            f"'{entity.source.name}' AS table_name",
            f"{entity.bronze_key[0]} AS row_key",
            "inline(violations)",
        )
        for entity in DIMENSIONS
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer, item, store, date and time keys in sales that are missing from their parent tables."""
    inputs = Inputs(spark, data_dir)
    parents = {
        column: inputs.read(parent) for column, parent in SALES_FOREIGN_KEYS.items()
    }
    return find_orphan_keys(inputs.read(SALES.source), parents)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate merge keys in the extracts. One distinct row means exact duplicates; more means a conflict."""
    inputs = Inputs(spark, data_dir)

    def audit_entity(entity: Entity) -> DataFrame:
        key, item_key = (*entity.bronze_key, "bigint(NULL)")[:2]
        return find_duplicate_keys(
            inputs.read(entity.source), entity.bronze_key
        ).selectExpr(
            f"'{entity.source.name}' AS table_name",
            f"{key} AS key_value",
            f"{item_key} AS item_key",
            "row_count",
            "distinct_rows",
        )

    return union_all(
        run_concurrently(spark, (partial(audit_entity, entity) for entity in ENTITIES))
    )
