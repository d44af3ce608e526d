"""One-row-per-table summaries of a stored warehouse."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.totals import money_total, total
from tillhouse.model.schemas import MONEY_TOTAL
from tillhouse.operators.joins import union_all
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the `layer`, `table_name` and current `row_count` of all twelve tables."""
    return union_all(
        table.read().selectExpr(
            f"'{layer}' AS layer",
            f"'{table.schema.name}' AS table_name",
            "count(*) AS row_count",
        )
        for layer, tables in warehouse.layers().items()
        for table in tables
    )


def active_totals(warehouse: Warehouse) -> DataFrame:
    """Return total and active row counts per silver and gold table, plus the amount paid for active sales."""
    layers = warehouse.layers()
    return union_all(
        _table_active_totals(layer, table)
        for layer in ("silver", "gold")
        for table in layers[layer]
    )


def load_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts for all twelve tables, plus the amount paid and null timestamp count where applicable."""

    def summarize_table(layer: str, table: Table) -> DataFrame:
        fields = table.schema.fields
        paid_total = next(
            (
                money_total(name)
                for name in ("ss_net_paid", "paid_amount")
                if name in fields
            ),
            F.lit(None),
        )
        null_ts_count = next(
            (
                F.count_if(F.isnull(name))
                for name in ("sold_at", "from_dt")
                if name in fields
            ),
            F.lit(None),
        )
        measures = [
            paid_total.cast(MONEY_TOTAL).alias("paid_total"),
            null_ts_count.cast("bigint").alias("undated_rows"),
        ]
        return table.read().select(
            *_label_columns(layer, table), F.count("*").alias("row_count"), *measures
        )

    return union_all(
        summarize_table(layer, table)
        for layer, tables in warehouse.layers().items()
        for table in tables
    )


def measure_run_changes(warehouse: Warehouse, run: Callable[[], object]) -> DataFrame:
    """Call `run` and return `active_totals` with counts of rows added and removed. An updated row counts as both."""
    layers = warehouse.layers()
    watchers = {
        (layer, table): table.watch(net=True)
        for layer in ("silver", "gold")
        for table in layers[layer]
    }
    run()

    def count_changes(layer: str, table: Table) -> DataFrame:
        before, after = watchers[layer, table]()
        deltas = before.withColumn("gain", F.lit(-1)).union(
            after.withColumn("gain", F.lit(1))
        )
        net_changes = deltas.groupBy(*table.schema.columns).agg(
            F.sum("gain").alias("gain")
        )
        added, removed = (
            total(F.greatest(sign * F.col("gain"), F.lit(0))) for sign in (1, -1)
        )
        return net_changes.select(
            *_label_columns(layer, table),
            added.alias("rows_added"),
            removed.alias("rows_removed"),
        )

    return active_totals(warehouse).join(
        union_all(count_changes(*layer_and_table) for layer_and_table in watchers),
        ["layer", "table_name"],
    )


def _label_columns(layer: str, table: Table) -> list[Column]:
    return [F.lit(layer).alias("layer"), F.lit(table.schema.name).alias("table_name")]


def _table_active_totals(layer: str, table: Table) -> DataFrame:
    columns = table.schema.columns
    is_active = F.lit(True)
    if "is_deleted" in columns:
        is_active = ~F.col("is_deleted")
    elif "current_flag" in columns:
        is_active = F.col("current_flag")
    paid_total = (
        money_total(F.when(is_active, F.col("paid_amount")))
        if "paid_amount" in columns
        else F.lit(None)
    )
    return table.read().select(
        *_label_columns(layer, table),
        F.count("*").alias("row_count"),
        F.count_if(is_active).alias("live_count"),
        paid_total.cast(MONEY_TOTAL).alias("paid_total"),
    )
