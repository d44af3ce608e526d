"""Daily revenue per store, updated incrementally as sale lines are inserted, updated and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.totals import total
from tillhouse.model.entities import SALES
from tillhouse.model.schemas import BIGINT, DATE, MONEY_TOTAL, define_schema
from tillhouse.operators.joins import union_all
from tillhouse.operators.soft_delete import live
from tillhouse.plans.journal import unread_history
from tillhouse.plans.layers import LoadedTables, to_silver_changes
from tillhouse.plans.load import ensure_silver
from tillhouse.plans.merges import merge_silver
from tillhouse.session import checkpoint
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.layouts import days
from tillhouse.sources.tables import Table, get_latest_offsets, is_behind
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.follow import start_stream

DAILY_REVENUE = define_schema(
    "daily_store_revenue",
    store_id=BIGINT,
    ss_sold_date=DATE,
    line_count=BIGINT,
    units=BIGINT,
    paid_total=MONEY_TOTAL,
)
_GROUP_COLUMNS = ["store_id", "ss_sold_date"]
_MEASURES = {"line_count": "1", "units": "quantity", "paid_total": "paid_amount"}


def daily_revenue(warehouse: Warehouse) -> Table:
    return warehouse.table("marts", DAILY_REVENUE, days("ss_sold_date"), _GROUP_COLUMNS)


def update_daily_revenue(warehouse: Warehouse) -> None:
    """Update the totals from the sales journal: subtract the old values of changed lines and add the new ones.

    Only the first run after a load reads silver.
    """
    revenue_table = daily_revenue(warehouse)
    silver_table = warehouse.silver(SALES)
    journal = warehouse.journal(SALES)
    if journal.mark_name not in revenue_table.marks:
        revenue_table.replace(
            _sum_measures(_signed_measures(silver_table.read(), 1)),
            {journal.mark_name: silver_table.position_in(journal)},
        )
    if is_behind(revenue_table, journal):
        history = unread_history(warehouse, SALES, revenue_table)
        deltas_df = checkpoint(
            _sum_measures(
                _signed_measures(history.as_read().silver(), -1),
                _signed_measures(history.silver(), 1),
            )
        )
        totals_df = _sum_measures(revenue_table.read(deltas_df), deltas_df)
        revenue_table.upsert(
            totals_df.filter(F.col("line_count") > 0),
            deltas_df,
            get_latest_offsets(journal),
        )


def _signed_measures(sales_df: DataFrame, sign: int) -> DataFrame:
    return live(sales_df).selectExpr(
        *_GROUP_COLUMNS,
        *(f"{sign} * {expr} AS {name}" for name, expr in _MEASURES.items()),
    )


def _sum_measures(*measure_dfs: DataFrame) -> DataFrame:
    return (
        union_all(measure_dfs)
        .groupBy(*_GROUP_COLUMNS)
        .agg(*(total(name).alias(name) for name in _MEASURES))
    )


def start_daily_revenue_stream(
    warehouse: Warehouse, logs: Inputs, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge the sales change stream into silver and keep `daily_revenue` in sync.

    If the main refresh already maintains silver, call `update_daily_revenue` instead.
    """

    def process_batch(changes_df: DataFrame) -> None:
        merge_silver(warehouse, SALES, changes_df)
        update_daily_revenue(warehouse)

    update_daily_revenue(warehouse)
    checkpoint_location = warehouse.stream_position(
        warehouse.state_area(), DAILY_REVENUE.name, logs
    )
    return start_stream(
        to_silver_changes(SALES, logs.stream(SALES.log)),
        checkpoint_location,
        process_batch,
        trigger_interval,
    )


def stream_daily_store_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update daily revenue per store from the sales change stream and return the result."""
    warehouse = Warehouse(spark, root)
    loaded_tables = LoadedTables(spark, data_dir)
    ensure_silver(warehouse, loaded_tables, SALES)
    start_daily_revenue_stream(warehouse, loaded_tables.inputs)
    return daily_revenue(warehouse).read()
