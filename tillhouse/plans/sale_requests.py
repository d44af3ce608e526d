"""Bulk processing of synthetic sale requests, for load testing a warehouse.

A request specifies a number of sales for a given customer, for random customers, or for one new customer each.
All pending requests are processed in one batch. Issued sales are committed first, and bronze and the change
logs are populated from that table, so an interrupted run neither loses nor duplicates tickets.
"""

import time
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import (
    date_to_int,
    format_padded_time,
    timestamp_literal,
    utc_now,
)
from tillhouse.functions.hashing import uniform_int
from tillhouse.functions.totals import money_total
from tillhouse.model.entities import CUSTOMER, ENTITIES, ITEM, SALES, STORE, Entity
from tillhouse.model.schemas import (
    BIGINT,
    FLAG,
    MONEY_TOTAL,
    SALE_REQUESTS,
    STRING,
    TIMESTAMP,
    define_schema,
)
from tillhouse.operators.changes import UPSERT_ACTIONS, apply_change_log
from tillhouse.operators.joins import flag_matching, not_matching, union_all
from tillhouse.operators.numbering import repeat_rows, running_totals
from tillhouse.operators.sampling import KeyPool
from tillhouse.plans.capture import record_changes
from tillhouse.plans.load import ensure_bronze
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.layouts import key_range_layout
from tillhouse.sources.tables import VERSION, Table, is_behind, read_unconsumed
from tillhouse.sources.warehouse import Warehouse

DEFAULT_SALES_PER_REQUEST = 10

# Prefixes prepended to the key to build a placeholder customer's external ID and names.
PLACEHOLDER_PREFIXES = {
    "c_customer_id": "NC_",
    "c_first_name": "FName_",
    "c_last_name": "LName_",
}

# Inclusive (min, max) range for each randomly generated column of a synthetic sale line.
RANDOM_VALUE_RANGES = {
    "ss_sold_date_sk": (10_000, 99_999),
    "ss_sold_time_sk": (10_000, 99_999),
    "ss_cdemo_sk": (1, 5000),
    "ss_hdemo_sk": (1, 5000),
    "ss_addr_sk": (1, 5000),
    "ss_store_sk": (1, 5000),
    "ss_promo_sk": (1, 5000),
    "ss_quantity": (1, 10),
    "ss_wholesale_cost": (1, 50),
    "ss_list_price": (1, 100),
    "ss_sales_price": (1, 100),
    "ss_ext_discount_amt": (0, 10),
    "ss_ext_sales_price": (1, 300),
    "ss_ext_wholesale_cost": (1, 50),
    "ss_ext_list_price": (1, 300),
    "ss_ext_tax": (0, 20),
    "ss_coupon_amt": (0, 10),
    "ss_net_paid": (1, 300),
    "ss_net_paid_inc_tax": (1, 320),
    "ss_net_profit": (1, 300),
}

_RESPONSE_FIELDS = {
    "request_id": BIGINT,
    "requested_at": TIMESTAMP,
    "served_at": TIMESTAMP,
}
ISSUED_SALES = define_schema(
    "issued_sales", **_RESPONSE_FIELDS, create_new_customer=FLAG, **SALES.bronze.fields
)
REGISTERED_CUSTOMERS = define_schema(
    "registered_customers", **_RESPONSE_FIELDS, customer_id=BIGINT
)
REJECTED_REQUESTS = define_schema(
    "rejected_requests", **SALE_REQUESTS.fields, reason=STRING
)


def issued_sales(warehouse: Warehouse) -> Table:
    return warehouse.table(
        warehouse.bronze_state_area(),
        ISSUED_SALES,
        key_range_layout("ss_ticket_number"),
    )


def registered_customers(warehouse: Warehouse) -> Table:
    return warehouse.table(
        warehouse.bronze_state_area(),
        REGISTERED_CUSTOMERS,
        key_range_layout("customer_id"),
    )


def rejected_requests(warehouse: Warehouse) -> Table:
    return warehouse.table(
        warehouse.bronze_state_area(), REJECTED_REQUESTS, key_range_layout("request_id")
    )


def create_manual_request(
    spark: SparkSession, count: int, new_customers: bool, customer_id: int | None = None
) -> DataFrame:
    """Create a manual request with the current timestamp. Its ID is negative to avoid colliding with queued requests."""
    values = {
        "request_id": F.lit(-time.time_ns()),
        "requested_at": timestamp_literal(utc_now()),
        "no_of_records": F.lit(count),
        "create_new_customer": F.lit(new_customers),
        "customer_id": F.lit(customer_id),
    }
    return SALE_REQUESTS.pad(spark.range(1, numPartitions=1).withColumns(values))


def get_pending_requests(requests: DataFrame) -> DataFrame:
    """Return pending requests for at least one sale, deduplicated by ID and with defaults applied."""
    pending = requests.filter("receipt_json IS NULL").dropDuplicates(["request_id"])
    with_defaults = pending.fillna(
        {"no_of_records": DEFAULT_SALES_PER_REQUEST, "create_new_customer": False}
    )
    return with_defaults.filter("no_of_records > 0")


def check_requests(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate pending requests, adding a rejection `reason` column that is null for valid ones."""
    customer_keys = customers.selectExpr("c_customer_sk AS customer_id").dropna()
    reason = (
        F.when(F.col("create_new_customer"), F.lit(None))
        .when(
            F.isnotnull("customer_id"), F.when(~F.col("is_known"), "unknown_customer")
        )
        .when(customer_keys.agg(F.count("*")).scalar() == 0, "no_customers")
    )
    return flag_matching(requests, customer_keys, ["customer_id"], "is_known").select(
        *requests.columns, reason.alias("reason")
    )


def placeholder_customers(rows: DataFrame, key: Column) -> DataFrame:
    """Build one placeholder customer per row, deriving its IDs and names from `key` and its dates from `requested_at`."""
    created_date = F.col("requested_at").cast("date")
    name_cols = [
        F.concat(F.lit(prefix), key.cast("string")).alias(name)
        for name, prefix in PLACEHOLDER_PREFIXES.items()
    ]
    date_cols = [
        created_date.alias("c_created_date"),
        date_to_int(created_date).alias("c_first_sales_date_sk"),
    ]
    return rows.select("served_at", key.alias("c_customer_sk"), *name_cols, *date_cols)


def next_key(
    warehouse: Warehouse, entity: Entity, extracts: Inputs | None, logs: Inputs | None
) -> int:
    """Return the next key (ticket number for sales) after the maximum in bronze, silver, extracts and change logs."""
    raw_key = entity.bronze_key[0]
    sources = [
        warehouse.bronze(entity).read(),
        warehouse.silver(entity).read().withColumnRenamed(entity.key[0], raw_key),
    ]
    if extracts:
        sources.append(extracts.read(entity.source))
    if logs:
        sources.append(
            logs.read_if_present(entity.log).filter(
                F.col("change_action").isin(*UPSERT_ACTIONS)
            )
        )
    # The last source usually has the newest keys. Its maximum is a lower bound for data skipping in the other scans.
    *other_sources, last_source = (df.select(raw_key) for df in sources)
    lower_bound = F.lit(last_source.agg(F.max(raw_key)).first()[0])
    higher_keys = union_all(other_sources).filter(
        lower_bound.isNull() | (F.col(raw_key) > lower_bound)
    )
    return (
        higher_keys.agg(F.coalesce(F.max(raw_key), lower_bound)).first()[0] or 0
    ) + 1


def get_existing_customers(
    warehouse: Warehouse, logs: Inputs | None = None
) -> DataFrame:
    """Return the bronze customer keys after applying both consumed and pending changes from `logs`."""
    keys = warehouse.bronze(CUSTOMER).read().select("c_customer_sk", "c_customer_id")
    return (
        apply_change_log(keys, logs.read_if_present(CUSTOMER.log), CUSTOMER.bronze_key)
        if logs
        else keys
    )


def register_customers(
    warehouse: Warehouse,
    requests: DataFrame,
    extracts: Inputs | None = None,
    logs: Inputs | None = None,
) -> DataFrame:
    """Append and return the placeholder customers for unprocessed requests, without generating sales."""
    registered_table = registered_customers(warehouse)
    _sync_to_bronze(warehouse)
    requests = _get_unprocessed_requests(
        requests, registered_table, issued_sales(warehouse)
    ).filter("create_new_customer")
    with_offsets, _ = running_totals(
        requests, ["request_id"], {"earlier": F.col("no_of_records")}
    )
    key = (
        F.col("earlier")
        + F.col("customer")
        + next_key(warehouse, CUSTOMER, extracts, logs)
    )
    customers = repeat_rows(with_offsets, F.col("no_of_records"), "customer")

    version_before = registered_table.version
    registered_table.append(
        customers.withColumns(
            {
                "customer_id": key,
                "served_at": timestamp_literal(_get_processing_time(logs)),
            }
        )
    )
    _sync_to_bronze(warehouse)
    return CUSTOMER.bronze.pad(
        placeholder_customers(
            registered_table.read_after(version_before), F.col("customer_id")
        )
    )


def process_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    extracts: Inputs | None = None,
    seed: int = 0,
    real_stores: bool = False,
    logs: Inputs | None = None,
) -> DataFrame:
    """Process the pending requests that this warehouse has not handled yet, and return the issued sales.

    Pass `extracts` to avoid key collisions with rows excluded from the load. Pass the `logs` consumed by
    the refresh to avoid collisions with their keys too, and to reject requests for customers deleted there.
    Unless `real_stores` is set, store keys are arbitrary, so most lines will stay pending on a missing store.
    """
    issued_table = issued_sales(warehouse)
    rejected_table = rejected_requests(warehouse)
    _sync_to_bronze(warehouse)
    customers = get_existing_customers(warehouse, logs)
    if logs:
        # Checkpoint so that validation and key sampling do not each replay the change log onto bronze.
        customers = checkpoint(customers.select("c_customer_sk"))
    pool_specs = {
        "any_customer": (customers, "c_customer_sk"),
        "ss_item_sk": (warehouse.bronze(ITEM).read(), "i_item_sk"),
    }
    if real_stores:
        pool_specs["ss_store_sk"] = (warehouse.bronze(STORE).read(), "s_store_sk")
    validated, first_ticket, first_customer_key, served_at, *pools = run_concurrently(
        warehouse.spark,
        (
            lambda: checkpoint(
                check_requests(
                    _get_unprocessed_requests(requests, issued_table, rejected_table),
                    customers,
                )
            ),
            partial(next_key, warehouse, SALES, extracts, logs),
            partial(next_key, warehouse, CUSTOMER, extracts, logs),
            partial(_get_processing_time, logs),
            *(partial(KeyPool, *spec) for spec in pool_specs.values()),
        ),
    )
    sales = _assign_ticket_numbers(
        validated.filter("reason IS NULL"), first_ticket, first_customer_key
    )
    sales = _generate_random_lines(
        sales, dict(zip(pool_specs, pools, strict=True)), seed
    )
    sales = sales.withColumn("served_at", timestamp_literal(served_at))

    version_before = issued_table.version
    writes = (
        partial(issued_table.append, sales),
        partial(rejected_table.append, validated.filter("reason IS NOT NULL")),
    )
    run_concurrently(warehouse.spark, writes)
    _sync_to_bronze(warehouse)
    return issued_table.read_after(version_before).drop(VERSION)


def _get_unprocessed_requests(
    requests: DataFrame, *response_tables: Table
) -> DataFrame:
    processed_ids = union_all(
        table.read().select("request_id") for table in response_tables
    )
    return not_matching(get_pending_requests(requests), processed_ids, ["request_id"])


def _get_processing_time(logs: Inputs | None) -> datetime:
    """Return the current time, advanced past all logged changes so a logged delete cannot override a later insert."""
    now = utc_now()
    if logs is None:
        return now
    batch_timestamps = union_all(
        logs.read_if_present(entity.log).select("batch_ts") for entity in ENTITIES
    )
    latest_ts = batch_timestamps.agg(F.max("batch_ts")).first()[0]
    return max(now, latest_ts + timedelta(seconds=1)) if latest_ts else now


def _assign_ticket_numbers(
    requests: DataFrame, first_ticket: int, first_customer_key: int
) -> DataFrame:
    """Expand requests to one row per sale, assigning a ticket number and, if requested, a `new_customer` key."""
    sale_count = F.col("no_of_records")
    is_new_customer = F.col("create_new_customer")
    weights = {
        "sales_before": sale_count,
        "customers_before": F.when(is_new_customer, sale_count).otherwise(0),
    }
    with_offsets, _ = running_totals(requests, ["request_id"], weights)
    return repeat_rows(with_offsets, sale_count, "sale").withColumns(
        {
            "ss_ticket_number": F.col("sales_before") + F.col("sale") + first_ticket,
            "new_customer": F.when(
                is_new_customer,
                F.col("customers_before") + F.col("sale") + first_customer_key,
            ),
        }
    )


def _generate_random_lines(
    sales: DataFrame, pools: Mapping[str, KeyPool], seed: int
) -> DataFrame:
    """Fill the remaining bronze columns. Random draws depend only on seed and ticket, so retries are deterministic."""
    for name, pool in pools.items():
        sales = pool.pick(sales, name, "ss_ticket_number", seed)
    columns = {
        name: uniform_int(low, high, "ss_ticket_number", seed, name)
        for name, (low, high) in RANDOM_VALUE_RANGES.items()
        if name not in pools
    }
    columns["ss_customer_sk"] = F.coalesce(
        "new_customer", "customer_id", "any_customer"
    )
    columns["ss_sold_date"] = F.col("requested_at").cast("date")
    columns["ss_sold_time"] = format_padded_time("requested_at")
    return sales.withColumns(columns)


def _sync_to_bronze(warehouse: Warehouse) -> None:
    """Append any registered customers, issued sale lines and their new customers that are not yet in bronze."""
    issued_table = issued_sales(warehouse)

    def extract_new_customers(sales: DataFrame) -> DataFrame:
        return placeholder_customers(
            sales.filter("create_new_customer"), F.col("ss_customer_sk")
        )

    def sync_customers() -> None:
        registered_table = registered_customers(warehouse)
        _append_new_records(
            warehouse,
            CUSTOMER,
            registered_table,
            partial(placeholder_customers, key=F.col("customer_id")),
        )
        _append_new_records(warehouse, CUSTOMER, issued_table, extract_new_customers)

    run_concurrently(
        warehouse.spark,
        (
            sync_customers,
            partial(
                _append_new_records, warehouse, SALES, issued_table, lambda sales: sales
            ),
        ),
    )


def _append_new_records(
    warehouse: Warehouse,
    entity: Entity,
    record: Table,
    to_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Append unconsumed rows from `record` to bronze, and log them for the refresh as inserts at `served_at`."""
    bronze = warehouse.bronze(entity)
    if is_behind(bronze, record):
        new_rows, watermarks = read_unconsumed(bronze, record)
        cdc_columns = (
            f"{entity.bronze_key[0]} AS position",
            "'INSERT' AS change_action",
            "served_at AS batch_ts",
        )
        record_changes(
            warehouse, entity, to_rows(new_rows).selectExpr(*cdc_columns, "*")
        )
        bronze.append(entity.bronze.pad(to_rows(new_rows)), watermarks)


def sale_request_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the pending sale requests, reporting the customer type or rejection reason for each."""
    inputs = Inputs(spark, data_dir)
    validated = check_requests(
        get_pending_requests(inputs.read(SALE_REQUESTS)), inputs.read(CUSTOMER.source)
    )
    customer_type_expr = "IF(create_new_customer, 'new_customers', IF(customer_id IS NULL, 'any_customers', 'given_customer'))"
    return validated.selectExpr(
        "request_id",
        "no_of_records AS sales",
        "reason IS NULL AS accepted",
        f"coalesce(reason, {customer_type_expr}) AS outcome",
    )


def append_sales_batch(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process all pending sale requests, loading bronze first if needed, and return the issued tickets."""
    return summarize_tickets(_load_and_process_requests(spark, data_dir, root))


def generate_store_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append one random bronze line per requested ticket, and return the new lines."""
    return _load_and_process_requests(spark, data_dir, root).select(
        *SALES.bronze.columns
    )


def register_new_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the placeholder customers for pending requests to bronze, without generating sales."""
    warehouse = Warehouse(spark, root)
    inputs = Inputs(spark, data_dir)
    ensure_bronze(warehouse, inputs, CUSTOMER)
    return register_customers(warehouse, inputs.read(SALE_REQUESTS), inputs)


def summarize_tickets(issued: DataFrame) -> DataFrame:
    """Select the fields of the issued sales that are returned to callers."""
    return issued.selectExpr(
        "ss_ticket_number AS ticket_id",
        "request_id",
        "create_new_customer",
        "ss_customer_sk AS customer_id",
    )


def ticket_origins(warehouse: Warehouse) -> DataFrame:
    """Return each fact ticket's line count with its source request and new customer, or amount paid if not requested."""
    by_ticket = warehouse.gold(SALES).read().groupBy("ticket_number")
    totals = by_ticket.agg(
        F.count("*").alias("line_count"), money_total("paid_amount").alias("paid")
    )
    new_customer_expr = (
        "IF(create_new_customer, ss_customer_sk, NULL) AS new_customer_id"
    )
    issued = (
        issued_sales(warehouse)
        .read()
        .selectExpr(
            "ss_ticket_number AS ticket_number", "request_id", new_customer_expr
        )
    )
    outside_paid = (
        F.when(F.isnull("request_id"), F.col("paid")).otherwise(0).cast(MONEY_TOTAL)
    )
    return (
        totals.join(issued, "ticket_number", "left")
        .withColumn("outside_paid", outside_paid)
        .drop("paid")
    )


def _load_and_process_requests(
    spark: SparkSession, data_dir: str, root: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, root)
    inputs = Inputs(spark, data_dir)
    ensure_bronze(warehouse, inputs, CUSTOMER)
    run_concurrently(
        spark,
        (partial(ensure_bronze, warehouse, inputs, entity) for entity in (ITEM, SALES)),
    )
    return process_requests(warehouse, inputs.read(SALE_REQUESTS), inputs)
