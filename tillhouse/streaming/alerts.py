"""Alerts for consecutive task failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.schemas import (
    BIGINT,
    FLAG,
    STRING,
    TASK_RUNS,
    TIMESTAMP,
    define_schema,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.streaks import failure_streaks
from tillhouse.session import checkpoint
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

ALERT_AFTER_FAILURES = 3

_TASK_KEY = ["deployment", "task_name"]
OUTCOMES = define_schema(
    "run_outcomes",
    run_id=BIGINT,
    deployment=STRING,
    task_name=STRING,
    scheduled_time=TIMESTAMP,
    failed=FLAG,
)
ALERTS = define_schema(
    "failure_alerts",
    first_run_id=BIGINT,
    deployment=STRING,
    task_name=STRING,
    failure_count=BIGINT,
    first_failed_at=TIMESTAMP,
    last_failed_at=TIMESTAMP,
    recovered_at=TIMESTAMP,
)
# Store streaks of any length, since a late-arriving run can extend a short one to the alert threshold.
STREAKS = define_schema("failure_streaks", **ALERTS.fields, recovered_run_id=BIGINT)


def run_outcomes(warehouse: Warehouse) -> Table:
    return warehouse.table("ops", OUTCOMES, days("scheduled_time"))


def stored_streaks(warehouse: Warehouse) -> Table:
    return warehouse.table("ops", STREAKS, days("recovered_at"), ["first_run_id"])


def failure_alerts(warehouse: Warehouse) -> Table:
    return warehouse.table("marts", ALERTS, days("recovered_at"), ["first_run_id"])


def start_failure_alert_stream(
    warehouse: Warehouse, inputs: Inputs, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `failure_alerts`. Late runs are applied in event-time order and may split or end an alert."""
    outcomes = run_outcomes(warehouse)
    streaks = stored_streaks(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        append_deduplicated(outcomes, batch_df, ["run_id"])
        _update_streaks(streaks, failure_alerts(warehouse), outcomes)

    runs = inputs.stream(TASK_RUNS).filter("task_state IN ('FAILED', 'SUCCEEDED')")
    runs = runs.withColumns(
        {"task_name": F.lower("task_name"), "failed": F.col("task_state") == "FAILED"}
    )
    return start_stream(
        runs.select(*OUTCOMES.columns),
        warehouse.stream_position("ops", ALERTS.name, inputs),
        process_batch,
        trigger_interval,
    )


def _update_streaks(streaks: Table, alerts: Table, outcomes: Table) -> None:
    """Recompute each task's failure streaks, starting from the earliest one that a new run could affect."""
    new_runs, offsets = read_unconsumed(streaks, outcomes)
    run_key = _run_sort_key("scheduled_time", "run_id")
    first_failure_key = _run_sort_key("first_failed_at", "first_run_id")
    existing_streaks = streaks.read()

    earliest_runs = new_runs.groupBy(*_TASK_KEY).agg(F.min(run_key).alias("restart"))
    is_affected = F.isnull("recovered_at") | (
        _run_sort_key("recovered_at", "recovered_run_id") > F.col("restart")
    )
    affected_starts = (
        lookup_join(existing_streaks, earliest_runs, _TASK_KEY, "inner")
        .filter(is_affected)
        .select(*_TASK_KEY, first_failure_key.alias("restart"))
    )
    replay_starts = checkpoint(
        earliest_runs.unionByName(affected_starts)
        .groupBy(*_TASK_KEY)
        .agg(F.min("restart").alias("restart"))
    )

    min_replay_time, _ = get_time_range(replay_starts, "restart.time")
    if min_replay_time is None:
        return
    replay_runs = lookup_join(
        read_landed_between(outcomes, min_replay_time),
        replay_starts,
        _TASK_KEY,
        "inner",
    ).filter(run_key >= F.col("restart"))
    hour_bucket = F.struct(
        F.col("scheduled_time").cast("date"), F.hour("scheduled_time")
    )
    updated_streaks = failure_streaks(
        replay_runs, _TASK_KEY, run_key, hour_bucket, F.col("failed")
    ).selectExpr(
        *_TASK_KEY,
        "failures AS failure_count",
        "first.run AS first_run_id",
        "first.time AS first_failed_at",
        "last.time AS last_failed_at",
        "recovered.time AS recovered_at",
        "recovered.run AS recovered_run_id",
    )
    updated_streaks = checkpoint(updated_streaks)

    def get_stale_rows(table: Table) -> DataFrame:
        return lookup_join(table.read(), replay_starts, _TASK_KEY, "inner").filter(
            first_failure_key >= F.col("restart")
        )

    # Write streaks last because that commits the offsets. The alerts upsert is idempotent, so retries are safe.
    alerts.upsert(
        updated_streaks.filter(F.col("failure_count") >= ALERT_AFTER_FAILURES),
        get_stale_rows(alerts),
    )
    streaks.upsert(updated_streaks, get_stale_rows(streaks), offsets)


def _run_sort_key(time_col: str, run_id_col: str) -> Column:
    return F.struct(F.col(time_col).alias("time"), F.col(run_id_col).alias("run"))


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process the available run history and return an alert for each streak of three or more task failures."""
    warehouse = Warehouse(spark, root)
    start_failure_alert_stream(warehouse, Inputs(spark, data_dir))
    return failure_alerts(warehouse).read()
