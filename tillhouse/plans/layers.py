"""DataFrame transformations between the bronze, silver and gold layers.

`LoadedTables` and `RefreshedTables` chain them lazily, for reports that run directly on an input directory.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import time_from_parts, format_unpadded_time
from tillhouse.model.entities import CUSTOMER, DIMENSIONS, ITEM, SALES, STORE, Entity
from tillhouse.model.schemas import DATE_DIM, TIME_DIM
from tillhouse.operators.changes import (
    ARRIVAL_ORDER_COLUMNS,
    has_key,
    filter_valid_changes,
)
from tillhouse.operators.joins import (
    flag_matching,
    matching,
    not_matching,
    split_by_bloom_filter,
    union_all,
    find_unmatched_keys,
)
from tillhouse.operators.soft_delete import live, merge_soft_delete, deduplicate_changes
from tillhouse.operators.versions import merge_scd2
from tillhouse.session import Stage
from tillhouse.sources.inputs import Inputs

type Parents = Mapping[Entity, DataFrame]

# Bronze sales are already filtered to known customers, so a fresh load can skip the customer join.
UNCHECKED_IN_BRONZE = (ITEM, STORE)

# Per entity: the date surrogate key to resolve in bronze, and the output date column.
_DATE_KEYS = {
    CUSTOMER: ("c_first_sales_date_sk", "c_created_date"),
    STORE: ("s_closed_date_sk", "closed_date"),
    SALES: ("ss_sold_date_sk", "ss_sold_date"),
}


def filter_sales_by_customers(
    customers_df: DataFrame, sales_df: DataFrame, stage: Stage | None = None
) -> DataFrame:
    """Return the raw sales lines whose customer key exists in the raw `customers_df`.

    Pass `stage` when most lines are expected to match. Unmatched customer keys are then computed first and removed
    with an anti join. This avoids shuffling the sales as long as those keys can be broadcast, at any customer count.
    """
    join_key = ["ss_customer_sk"]
    customer_keys_df = customers_df.selectExpr("c_customer_sk AS ss_customer_sk")
    if stage is None:
        return matching(sales_df, customer_keys_df, join_key)
    return not_matching(
        sales_df.filter(has_key(join_key)),
        stage(find_unmatched_keys(sales_df, customer_keys_df, join_key)),
        join_key,
    )


def resolve_calendar(entity: Entity, df: DataFrame, inputs: Inputs) -> DataFrame:
    """Resolve date and time surrogate keys with left joins. Rows with unmatched keys are kept, with null values."""
    if entity in _DATE_KEYS:
        date_key, date_column = _DATE_KEYS[entity]
        df = df.join(
            inputs.read(DATE_DIM).toDF(date_key, date_column), date_key, "left"
        )
    if entity is SALES:
        time_parts = ("t_hour", "t_minute", "t_second")
        time_df = inputs.read(TIME_DIM).select(
            "t_time_sk", format_unpadded_time(*time_parts), time_from_parts(*time_parts)
        )
        df = df.join(
            time_df.toDF("ss_sold_time_sk", "ss_sold_time", "time_of_day"),
            "ss_sold_time_sk",
            "left",
        )
    return df


def to_bronze(entity: Entity, raw_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Convert extracted rows to bronze, resolving calendar keys and leaving the source values unchanged."""
    return resolve_calendar(entity, raw_df, inputs).selectExpr(*entity.bronze.columns)


def to_silver(entity: Entity, bronze_df: DataFrame) -> DataFrame:
    """Convert the bronze rows that pass the entity's quality rule to active silver rows."""
    return entity.project(bronze_df.filter(entity.quality_rule), is_deleted="false")


def to_silver_changes(entity: Entity, log_df: DataFrame) -> DataFrame:
    """Filter a bronze change log to its valid rows and convert them with `transform_changes`."""
    return transform_changes(entity, filter_valid_changes(log_df, entity.bronze_key))


def transform_changes(
    entity: Entity, log_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Convert a bronze change log to silver rows that take effect at their `batch_ts`.

    A row that now fails the quality rule is treated as a delete, because a full reload would also drop it.
    """
    is_deleted = f"change_action = 'DELETE' OR ({entity.quality_rule}) IS NOT TRUE"
    return entity.project(
        log_df,
        is_deleted,
        *ARRIVAL_ORDER_COLUMNS,
        "batch_ts AS effective_ts",
        *extra_columns,
    )


def to_dimension(entity: Entity, silver_df: DataFrame) -> DataFrame:
    """Convert active silver rows to dimension rows. For SCD Type 2, each row becomes one current version."""
    active_df = live(silver_df)
    if entity.valid_from:
        active_df = active_df.selectExpr(
            "*",
            f"{entity.valid_from} AS from_dt",
            "NULL AS to_dt",
            "true AS current_flag",
        )
    return entity.gold.conform(active_df)


def to_fact(sales_df: DataFrame) -> DataFrame:
    """Convert active silver sales lines to fact rows. The caller must check referential integrity."""
    date_parts = (
        f"{part}(sold_at) AS sale_{part}"
        for part in ("year", "month", "day", "hour", "minute")
    )
    return live(sales_df).selectExpr("*", *date_parts).selectExpr(*SALES.gold.columns)


def drop_orphan_lines(sales_df: DataFrame, parents: Parents) -> DataFrame:
    """Keep the silver sales lines whose foreign keys all exist in the given silver parent tables."""
    for entity, parent_df in parents.items():
        sales_df = matching(sales_df, parent_df, entity.key)
    return sales_df


def flag_has_parents(
    sales_df: DataFrame, parents: Parents, stage: Stage | None = None
) -> DataFrame:
    """Add a `has_parents` column that is true for the sales lines `drop_orphan_lines` would keep.

    With `stage`, join to the unmatched keys instead of all parent keys, as in `filter_sales_by_customers`.
    """
    if stage:
        unmatched_key_dfs = (
            find_unmatched_keys(sales_df, parent_df, entity.key)
            for entity, parent_df in parents.items()
        )
        parents = dict.fromkeys(parents, stage(union_all(unmatched_key_dfs, pad=True)))
    flagged_df = sales_df
    has_all_parents = F.lit(True)
    for entity, lookup_df in parents.items():
        match_column = f"lists_{entity.name}"
        flagged_df = flag_matching(flagged_df, lookup_df, entity.key, match_column)
        has_all_parents &= (
            has_key(entity.key) & ~F.col(match_column) if stage else F.col(match_column)
        )
    return flagged_df.select(*sales_df.columns, has_all_parents.alias("has_parents"))


class LoadedTables:
    """The tables an unsampled load of an input directory would produce, computed without writing them.

    Jobs that read all sales and most of their columns should pass `stage` (see `filter_sales_by_customers`).
    """

    def __init__(self, spark: SparkSession, data_dir: str, stage: Stage | None = None):
        self.inputs = Inputs(spark, data_dir)
        self.stage = stage

    def bronze(self, entity: Entity) -> DataFrame:
        return to_bronze(entity, self._extracted(entity), self.inputs)

    def silver(self, entity: Entity) -> DataFrame:
        return to_silver(
            entity, resolve_calendar(entity, self._extracted(entity), self.inputs)
        )

    def keys(self, dimension: Entity) -> DataFrame:
        """Return the key column of a dimension's silver table."""
        valid_df = self.inputs.read(dimension.source).filter(dimension.quality_rule)
        return valid_df.select(*dimension.bronze_key).toDF(*dimension.key)

    def gold(self, entity: Entity) -> DataFrame:
        if entity is not SALES:
            return to_dimension(entity, self.silver(entity))
        return fact_of(self)

    def parents(self) -> Parents:
        """Return the dimension keys that silver sales still need to be validated against."""
        return {entity: self.keys(entity) for entity in UNCHECKED_IN_BRONZE}

    def _extracted(self, entity: Entity) -> DataFrame:
        return self._sales if entity is SALES else self.inputs.read(entity.source)

    @cached_property
    def _sales(self) -> DataFrame:
        return filter_sales_by_customers(
            self.inputs.read(CUSTOMER.source),
            self.inputs.read(SALES.source),
            self.stage,
        )


class RefreshedTables:
    """The tables after a full load and all of the directory's change logs, computed without writing a warehouse.

    With `stage` (see `LoadedTables`), unchanged sales also bypass the merge's shuffle.
    """

    def __init__(self, spark: SparkSession, data_dir: str, stage: Stage | None = None):
        self.loaded = LoadedTables(spark, data_dir, stage)

    def silver(self, entity: Entity) -> DataFrame:
        target_df = self.loaded.silver(entity)
        changes_df = self._changes(entity)
        unchanged_df = None
        if entity is SALES and self.loaded.stage:
            target_df, unchanged_df = split_by_bloom_filter(
                target_df, changes_df, entity.key
            )
        merged_df = merge_soft_delete(
            target_df, deduplicate_changes(changes_df, entity.key), entity.key
        )
        return (
            merged_df if unchanged_df is None else merged_df.unionByName(unchanged_df)
        )

    def gold(self, entity: Entity) -> DataFrame:
        if entity is SALES:
            return fact_of(self)
        if entity.valid_from:
            return merge_scd2(
                self.loaded.gold(entity),
                deduplicate_changes(self._changes(entity), entity.key),
                entity.key,
            )
        return to_dimension(entity, self.silver(entity))

    def parents(self) -> Parents:
        """Return the key and `is_deleted` columns of each silver dimension, without merging its attributes."""
        return {entity: self._status(entity) for entity in DIMENSIONS}

    def _status(self, dimension: Entity) -> DataFrame:
        key = dimension.key
        changes_df = deduplicate_changes(
            self._changes(dimension).selectExpr(
                *key, *ARRIVAL_ORDER_COLUMNS, "effective_ts", "is_deleted"
            ),
            key,
        )
        history_df = changes_df.unionByName(
            self.loaded.keys(dimension), allowMissingColumns=True
        )
        status_df = history_df.groupBy(*key).agg(
            F.expr("bool_or(is_deleted IS NOT TRUE) AS entered"),
            F.expr("max_by(is_deleted, effective_ts) IS TRUE AS is_deleted"),
        )
        return status_df.filter("entered").drop("entered")

    def _changes(self, entity: Entity) -> DataFrame:
        return to_silver_changes(entity, self.loaded.inputs.read(entity.log))


def fact_of(
    tables: LoadedTables | RefreshedTables, unchecked: Entity | None = None
) -> DataFrame:
    """Build the fact table. Callers that inner-join a dimension can pass it as `unchecked` to skip its key check."""
    parents = {
        entity: keys_df
        for entity, keys_df in tables.parents().items()
        if entity is not unchecked
    }
    return to_fact(drop_orphan_lines(tables.silver(SALES), parents))
