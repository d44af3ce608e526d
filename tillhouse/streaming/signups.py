"""Join customer sign-ups to the sale lines that arrive within a time window around them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import interval
from tillhouse.model.entities import CUSTOMER, SALES
from tillhouse.model.schemas import BIGINT, FLAG, MONEY, TIMESTAMP, define_schema
from tillhouse.operators.joins import not_matching
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.layouts import days
from tillhouse.sources.tables import Table, read_unconsumed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.follow import start_stream
from tillhouse.streaming.landing import (
    append_deduplicated,
    read_landed_between,
    get_time_range,
)

# A sale matches a sign-up if it arrives at most this long before or after it.
WINDOW_BEFORE_SIGNUP = timedelta(hours=2)
WINDOW_AFTER_SIGNUP = timedelta(hours=24)

_SALE_FIELDS = {"ticket_number": BIGINT, "item_id": BIGINT, "paid_amount": MONEY}
_EVENT_ID_COLUMNS = ["is_signup", "change_seq"]
EVENTS = define_schema(
    "signup_events",
    is_signup=FLAG,
    change_seq=BIGINT,
    batch_ts=TIMESTAMP,
    customer_id=BIGINT,
    **_SALE_FIELDS,
)
SIGNUP_SALES = define_schema(
    "signup_sales",
    signup_seq=BIGINT,
    sale_seq=BIGINT,
    customer_id=BIGINT,
    signup_ts=TIMESTAMP,
    sale_ts=TIMESTAMP,
    **_SALE_FIELDS,
)


def signup_events(warehouse: Warehouse) -> Table:
    return warehouse.table("ops", EVENTS, days("batch_ts"))


def signup_sales(warehouse: Warehouse) -> Table:
    return warehouse.table("marts", SIGNUP_SALES, days("sale_ts"))


def join_signups_to_sales(signups_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Range-join sign-ups to sales, using customer and day as join keys to limit fan-out for high-volume customers."""
    signups_df = signups_df.filter("is_signup").selectExpr(
        "customer_id", "change_seq AS signup_seq", "batch_ts AS signup_ts"
    )
    sales_df = sales_df.filter("NOT is_signup").withColumnsRenamed(
        {"change_seq": "sale_seq", "batch_ts": "sale_ts"}
    )
    window_start = F.col("signup_ts") - interval(WINDOW_BEFORE_SIGNUP)
    window_end = F.col("signup_ts") + interval(WINDOW_AFTER_SIGNUP)
    signup_days_df = signups_df.withColumn(
        "day", F.explode(F.sequence(window_start.cast("date"), window_end.cast("date")))
    )
    joined_df = sales_df.withColumn("day", F.col("sale_ts").cast("date")).join(
        signup_days_df, ["customer_id", "day"]
    )
    return joined_df.filter(F.col("sale_ts").between(window_start, window_end)).select(
        *SIGNUP_SALES.columns
    )


def start_signup_sales_stream(
    warehouse: Warehouse, logs: Inputs, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each sign-up/sale pair to `signup_sales` once both events have arrived, in either order."""
    events_table = signup_events(warehouse)
    signup_sales_table = signup_sales(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        append_deduplicated(events_table, batch_df, _EVENT_ID_COLUMNS)
        new_events_df, offsets = read_unconsumed(signup_sales_table, events_table)
        min_ts, max_ts = get_time_range(new_events_df, "batch_ts")
        if min_ts is None:
            return
        candidate_events_df = read_landed_between(
            events_table,
            min_ts - max(WINDOW_BEFORE_SIGNUP, WINDOW_AFTER_SIGNUP),
            max_ts + max(WINDOW_BEFORE_SIGNUP, WINDOW_AFTER_SIGNUP),
        )
        existing_signups_df = not_matching(
            candidate_events_df.filter("is_signup"),
            new_events_df.filter("is_signup"),
            ["change_seq"],
        )
        signup_sales_table.append(
            join_signups_to_sales(new_events_df, candidate_events_df).unionByName(
                join_signups_to_sales(existing_signups_df, new_events_df)
            ),
            offsets,
        )

    return start_stream(
        _read_event_stream(logs),
        warehouse.stream_position("ops", SIGNUP_SALES.name, logs),
        process_batch,
        trigger_interval,
    )


def _read_event_stream(logs: Inputs) -> DataFrame:
    """Union customer and sales inserts. A customer insert is a sign-up if it arrives on the customer's creation date."""
    common_columns = ("change_seq", "change_action", "batch_ts")
    signups_df = logs.stream(CUSTOMER.log).filter("c_created_date = date(batch_ts)")
    signups_df = signups_df.selectExpr(
        "true AS is_signup", *common_columns, "c_customer_sk AS customer_id"
    )
    alias_exprs = (
        f"{SALES.renamed[name]} AS {name}" for name in ("customer_id", *_SALE_FIELDS)
    )
    sales_df = logs.stream(SALES.log).selectExpr(
        "false AS is_signup", *common_columns, *alias_exprs
    )
    events_df = signups_df.unionByName(sales_df, allowMissingColumns=True)
    return events_df.filter(
        "change_action = 'INSERT' AND customer_id IS NOT NULL"
    ).select(*EVENTS.columns)


def stream_signup_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join sign-ups to the customer's sale lines from 2 hours before to 24 hours after."""
    warehouse = Warehouse(spark, root)
    start_signup_sales_stream(warehouse, Inputs(spark, data_dir))
    return signup_sales(warehouse).read()
