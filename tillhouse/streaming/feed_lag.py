"""Arrival lag of the sales change feed, aggregated by store and hour of sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import (
    truncate_to_hour,
    seconds_between,
    time_of_day,
    timestamp_at,
)
from tillhouse.model.entities import SALES
from tillhouse.model.schemas import BIGINT, CHANGE_HEADER, TIMESTAMP, define_schema
from tillhouse.operators.changes import CHANGE_ID_COLUMNS
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.layouts import days
from tillhouse.sources.tables import Table, read_unconsumed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.follow import start_stream
from tillhouse.streaming.landing import append_deduplicated

LATE_AFTER_SECONDS = 600

_GROUP_FIELDS = {"store_id": BIGINT, "sale_hour_start": TIMESTAMP}
SALE_ARRIVALS = define_schema(
    "sale_arrivals", **CHANGE_HEADER, **_GROUP_FIELDS, lag_seconds=BIGINT
)
HOURLY_LAG = define_schema(
    "hourly_feed_lag",
    **_GROUP_FIELDS,
    change_count=BIGINT,
    late_count=BIGINT,
    max_lag_seconds=BIGINT,
)


def sale_arrivals(warehouse: Warehouse) -> Table:
    return warehouse.table("ops", SALE_ARRIVALS, days("batch_ts"))


def hourly_lag(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "marts", HOURLY_LAG, days("sale_hour_start"), list(_GROUP_FIELDS)
    )


def start_feed_lag_stream(
    warehouse: Warehouse, inputs: Inputs, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate each sale change into `hourly_lag` exactly once, even if it arrives late or is redelivered."""
    arrivals_table = sale_arrivals(warehouse)
    lag_table = hourly_lag(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        append_deduplicated(arrivals_table, batch_df, CHANGE_ID_COLUMNS)
        new_arrivals, offsets = read_unconsumed(lag_table, arrivals_table)
        existing_df = lag_table.read(new_arrivals)
        is_late = (F.col("lag_seconds") > LATE_AFTER_SECONDS).cast("bigint")
        combined_df = existing_df.union(
            new_arrivals.select(*_GROUP_FIELDS, F.lit(1), is_late, "lag_seconds")
        )
        aggregated_df = combined_df.groupBy(*_GROUP_FIELDS).agg(
            F.sum("change_count"), F.sum("late_count"), F.max("max_lag_seconds")
        )
        lag_table.upsert(aggregated_df.toDF(*HOURLY_LAG.columns), existing_df, offsets)

    changes = inputs.stream(SALES.log).withColumn(
        "sold_at", timestamp_at("ss_sold_date", time_of_day("ss_sold_time"))
    )
    stream_df = changes.filter("sold_at IS NOT NULL").select(
        *CHANGE_HEADER,
        F.col("ss_store_sk").alias("store_id"),
        truncate_to_hour("sold_at").alias("sale_hour_start"),
        F.floor(seconds_between("sold_at", "batch_ts")).alias("lag_seconds"),
    )
    return start_stream(
        stream_df,
        warehouse.stream_position("ops", HOURLY_LAG.name, inputs),
        process_batch,
        trigger_interval,
    )


def stream_hourly_feed_lag(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process the available sales feed and return change counts and lag metrics per store and hour of sale."""
    warehouse = Warehouse(spark, root)
    start_feed_lag_stream(warehouse, Inputs(spark, data_dir))
    return hourly_lag(warehouse).read()
