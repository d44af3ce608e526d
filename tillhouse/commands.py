"""CLI commands that operate on a stored warehouse."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.audits.runs import REFRESH_TASK_PATTERNS, list_runs
from tillhouse.functions.clock import utc_now
from tillhouse.model.entities import ENTITIES
from tillhouse.model.schemas import SALE_REQUESTS
from tillhouse.plans.backup import copy_table
from tillhouse.plans.capture import sync_bronze
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.layers import LoadedTables
from tillhouse.plans.load import (
    Sample,
    create_warehouse,
    load_warehouse,
    rebuild_warehouse,
)
from tillhouse.plans.merges import customer_feed, merge_bronze
from tillhouse.plans.sale_requests import (
    DEFAULT_SALES_PER_REQUEST,
    check_requests,
    get_existing_customers,
    register_customers,
    process_requests,
    create_manual_request,
    summarize_tickets,
)
from tillhouse.plans.summaries import active_totals, row_counts
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.stored_reports import stored_reports
from tillhouse.streaming import alerts, feed_lag, revenue, signups, wide_sales
from tillhouse.streaming.refresh import Refresh

_ENTITY_FEEDS = (Warehouse.journal, Warehouse.mirrored, Warehouse.landed)
_STREAM_TABLES = (
    Warehouse.run_log,
    Warehouse.waiting_lines,
    customer_feed,
    alerts.run_outcomes,
    alerts.stored_streaks,
    alerts.failure_alerts,
    feed_lag.sale_arrivals,
    feed_lag.hourly_lag,
    revenue.daily_revenue,
    signups.signup_events,
    signups.signup_sales,
)


def load(
    warehouse: Warehouse,
    extracts: str,
    customer_percent: float = 100,
    sales_percent: float = 100,
    seed: int = Sample.seed,
) -> DataFrame:
    """Load all twelve tables from a directory of extracts, with optional sampling."""
    sample = (
        None
        if customer_percent == sales_percent == 100
        else Sample(customer_percent, sales_percent, seed)
    )
    load_warehouse(warehouse, Inputs(warehouse.spark, extracts), sample)
    return row_counts(warehouse)


def create(warehouse: Warehouse) -> DataFrame:
    """Create a warehouse with twelve empty tables."""
    create_warehouse(warehouse)
    return row_counts(warehouse)


def rebuild(warehouse: Warehouse) -> DataFrame:
    """Rebuild silver and gold from the stored bronze tables, for example after restoring bronze."""
    rebuild_warehouse(warehouse)
    return row_counts(warehouse)


def refresh(
    warehouse: Warehouse,
    logs: str | None = None,
    every: str | None = None,
    since: str | None = None,
    processing_clock: bool = False,
) -> DataFrame:
    """Apply pending changes from the warehouse and an optional change log directory, once or at an interval."""
    start = datetime.fromisoformat(since) if since else None
    Refresh(warehouse, _get_log_inputs(warehouse, logs), start, processing_clock).run(
        every
    ).awaitTermination()
    return active_totals(warehouse)


def serve(
    warehouse: Warehouse,
    requests: str,
    seed: int = 0,
    real_stores: bool = False,
    logs: str | None = None,
) -> DataFrame:
    """Append synthetic sales for the pending requests in an input directory, avoiding key collisions with `logs`."""
    inputs = Inputs(warehouse.spark, requests)
    sales_df = process_requests(
        warehouse,
        inputs.read(SALE_REQUESTS),
        inputs,
        seed,
        real_stores,
        _get_log_inputs(warehouse, logs),
    )
    return summarize_tickets(sales_df)


def add_sales(
    warehouse: Warehouse,
    count: int = DEFAULT_SALES_PER_REQUEST,
    new_customers: bool = False,
    customer_id: int | None = None,
    real_stores: bool = False,
    logs: str | None = None,
) -> DataFrame:
    """Append synthetic sales for new customers (one per sale), a specific customer, or random customers."""
    request_df = create_manual_request(
        warehouse.spark, count, new_customers, customer_id
    )
    log_inputs = _get_log_inputs(warehouse, logs)
    if (
        reason := check_requests(
            request_df, get_existing_customers(warehouse, log_inputs)
        )
        .first()
        .reason
    ):
        raise SystemExit(f"No sales were added: {reason}")
    return summarize_tickets(
        process_requests(
            warehouse, request_df, real_stores=real_stores, logs=log_inputs
        )
    )


def add_customers(
    warehouse: Warehouse, count: int = 1, logs: str | None = None
) -> DataFrame:
    """Append placeholder customers with the next available keys."""
    request_df = create_manual_request(warehouse.spark, count, new_customers=True)
    return register_customers(
        warehouse, request_df, logs=_get_log_inputs(warehouse, logs)
    )


def sync(warehouse: Warehouse, extracts: str) -> DataFrame:
    """Sync bronze with newer full extracts, and capture the changes for the next refresh."""
    snapshot = LoadedTables(warehouse.spark, extracts)
    now = utc_now()
    run_concurrently(
        warehouse.spark,
        (partial(sync_bronze, warehouse, snapshot, entity, now) for entity in ENTITIES),
    )
    return row_counts(warehouse)


def mirror(warehouse: Warehouse, logs: str) -> DataFrame:
    """Merge a directory of change logs into bronze, which the refresh does not update."""
    inputs = Inputs(warehouse.spark, logs)
    merges = (
        partial(merge_bronze, warehouse, entity, inputs.read_if_present(entity.log))
        for entity in ENTITIES
    )
    run_concurrently(warehouse.spark, merges)
    return row_counts(warehouse)


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL over views such as bronze_customer, gold_fact_store_sales and task_runs."""
    warehouse.register_views()
    return warehouse.spark.sql(statement)


def report(warehouse: Warehouse, name: str, count: int = 10) -> DataFrame:
    """Run a report or audit on the stored tables. If the name is unknown, list the available ones."""
    return _lookup_option(stored_reports(warehouse, count), name)()


def status(warehouse: Warehouse) -> DataFrame:
    """Show row counts for the twelve tables."""
    return row_counts(warehouse)


def runs(warehouse: Warehouse, state: str | None = None) -> DataFrame:
    """List the task runs of past refreshes, newest first."""
    return list_runs(warehouse.run_log().read(), REFRESH_TASK_PATTERNS, state)


def backup(
    warehouse: Warehouse, backup_root: str, table: str = "bronze/store_sales"
) -> None:
    """Back up a table to another warehouse root."""
    copy_table(
        _get_table_by_name(warehouse, table),
        _get_table_by_name(Warehouse(warehouse.spark, backup_root), table),
    )


def restore(
    warehouse: Warehouse, backup_root: str, table: str = "bronze/store_sales"
) -> None:
    """Overwrite a table with its backup from another warehouse root."""
    copy_table(
        _get_table_by_name(Warehouse(warehouse.spark, backup_root), table),
        _get_table_by_name(warehouse, table),
    )


def compact(warehouse: Warehouse) -> None:
    """Compact each table's changes into its base files, and print the paths. Run while the refresh is suspended."""
    tables = [table for table in _get_incremental_tables(warehouse) if table.exists()]
    print(
        *run_concurrently(warehouse.spark, (table.compact for table in tables)),
        sep="\n",
    )


def erase(warehouse: Warehouse) -> None:
    """Erase deleted customers' personal data, and print the paths of older copies that still need to be removed."""
    for path in erase_customers(warehouse):
        print(path)


def publish(warehouse: Warehouse) -> None:
    """Update the denormalized sales table for external consumers, and print its path."""
    print(wide_sales.publish(warehouse))


COMMANDS = (
    load,
    create,
    rebuild,
    refresh,
    serve,
    add_sales,
    add_customers,
    sync,
    mirror,
    sql,
    report,
    status,
    runs,
    backup,
    restore,
    compact,
    erase,
    publish,
)


def _get_incremental_tables(warehouse: Warehouse) -> list[Table]:
    """Return the tables that the refresh and the other streams write to incrementally."""
    layer_tables = [table for layer in warehouse.layers().values() for table in layer]
    feed_tables = [
        get_feed(warehouse, entity) for entity in ENTITIES for get_feed in _ENTITY_FEEDS
    ]
    return [
        *layer_tables,
        *feed_tables,
        *(get_table(warehouse) for get_table in _STREAM_TABLES),
    ]


def _get_log_inputs(warehouse: Warehouse, folder: str | None) -> Inputs | None:
    return Inputs(warehouse.spark, folder) if folder else None


def _get_table_by_name(warehouse: Warehouse, name: str) -> Table:
    by_name = {
        f"{layer}/{table.schema.name}": table
        for layer, tables in warehouse.layers().items()
        for table in tables
    }
    return _lookup_option(by_name, name)


def _lookup_option[T](options: dict[str, T], name: str) -> T:
    if name not in options:
        raise SystemExit(f"There is no {name}. Choose from: {', '.join(options)}")
    return options[name]
