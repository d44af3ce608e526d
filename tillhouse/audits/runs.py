"""Monitoring queries over run history from a scheduler's `task_runs` table or a warehouse's run log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import interval, seconds_between
from tillhouse.model.schemas import TASK_RUNS
from tillhouse.operators.graphs import shortest_path_lengths
from tillhouse.operators.numbering import top_n_rows
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.run_log import ROOT_STEP

# LIKE patterns for task names; an underscore matches any single character.
REFRESH_TASK_PATTERNS = ("%process%",)
GOLD_TASK_PATTERNS = ("%process_dim%", "%process_fac%")

SCHEDULE_SECONDS = 60

_RUN_COLUMNS = (
    "run_id",
    "deployment",
    "task_name",
    "task_state",
    "scheduled_time",
    "completed_time",
)


def list_runs(
    runs: DataFrame, patterns: tuple[str, ...], state: str | None = None
) -> DataFrame:
    """List runs whose task name matches any ILIKE pattern, newest first. Filtering on FAILED adds the error message."""
    name_matches = F.lit(False)
    for pattern in patterns:
        name_matches |= F.col("task_name").ilike(pattern)
    matched_df = runs.filter(name_matches & _in_state(state) if state else name_matches)
    return matched_df.select(
        *_RUN_COLUMNS, *(["error_message"] if state == "FAILED" else [])
    ).orderBy(*_newest_first())


def get_latest_runs(
    runs: DataFrame, task: str, lookback: timedelta, limit: int
) -> DataFrame:
    """Return the latest `limit` runs of a task within `lookback` of the newest run in the history."""
    as_of = runs.agg(F.max("scheduled_time")).scalar()
    recent_df = runs.filter(
        (F.lower("task_name") == task.lower())
        & (F.col("scheduled_time") >= as_of - interval(lookback))
    )
    return top_n_rows(recent_df.select(*_RUN_COLUMNS), _newest_first(), limit)


def daily_health(runs: DataFrame) -> DataFrame:
    """Aggregate run counts by state, failure rate and successful run durations per deployment, task and day."""
    success_count = F.count_if(_in_state("SUCCEEDED"))
    failure_count = F.count_if(_in_state("FAILED"))
    success_seconds = F.when(_in_state("SUCCEEDED"), _duration())
    run_date = F.col("scheduled_time").cast("date")
    return runs.groupBy(
        "deployment",
        F.lower("task_name").alias("task_name"),
        run_date.alias("run_date"),
    ).agg(
        F.count("*").alias("run_count"),
        success_count.alias("succeeded_runs"),
        failure_count.alias("failed_runs"),
        F.count_if(_in_state("SKIPPED")).alias("skipped_runs"),
        F.try_divide(failure_count, failure_count + success_count).alias(
            "failure_rate"
        ),
        F.try_divide(
            F.sum(success_seconds).cast("double"), F.count(success_seconds)
        ).alias("mean_seconds"),
        F.max(success_seconds).cast("double").alias("max_seconds"),
    )


def cycle_latency(runs: DataFrame) -> DataFrame:
    """Return each refresh cycle's latency from scheduled start to last completion, and its slowest task."""
    slowest_first = F.when(_duration().isNotNull(), F.struct(-_duration(), "run_id"))
    latency = seconds_between(F.min("scheduled_time"), F.max("completed_time"))
    latency = F.when(F.bool_and(F.isnotnull("completed_time")), latency)
    cycles_df = runs.groupBy("cycle_id").agg(
        F.bool_or(F.lower("task_name") == ROOT_STEP).alias("is_refresh"),
        F.min("scheduled_time").alias("cycle_start"),
        F.count("*").alias("run_count"),
        F.bool_and(_in_state("SUCCEEDED")).alias("all_succeeded"),
        latency.cast("double").alias("latency_seconds"),
        (latency > SCHEDULE_SECONDS).alias("overran"),
        F.lower(F.min_by("task_name", slowest_first)).alias("slowest_task"),
    )
    return cycles_df.filter("is_refresh").drop("is_refresh")


def skip_causes(runs: DataFrame) -> DataFrame:
    """Link each skipped run to its failed or cancelled upstream runs, directly or through other skipped runs.

    The graph is traversed by task name within each cycle, and runs are joined to both ends afterwards.
    This avoids a path explosion when a cycle has many runs with the same task name.
    """

    def build_task_key(column: str) -> Column:
        return F.struct("cycle_id", F.lower(column).alias("name"))

    failed_or_cancelled_df = runs.filter(_in_state("FAILED", "CANCELLED"))
    causes_df = failed_or_cancelled_df.select(
        build_task_key("task_name").alias("origin"),
        F.col("run_id").alias("cause_run_id"),
    )
    edges_df = (
        runs.filter(_in_state("SKIPPED"))
        .withColumn("predecessor", F.explode(F.array_compact("predecessors")))
        .select(
            "run_id",
            build_task_key("predecessor").alias("node"),
            build_task_key("task_name").alias("next"),
        )
    )
    paths_df = shortest_path_lengths(
        causes_df.select(F.col("origin").alias("node")), edges_df.select("node", "next")
    )
    min_hops_df = (
        edges_df.join(paths_df, "node")
        .groupBy("run_id", "origin")
        .agg((F.min("hops") + 1).alias("hops"))
    )
    return min_hops_df.join(causes_df, "origin").selectExpr(
        "run_id", "cause_run_id", "origin.name AS cause_task", "hops"
    )


def _in_state(*states: str) -> Column:
    return F.col("task_state").isin(*states)


def _duration() -> Column:
    return seconds_between("started_time", "completed_time")


def _newest_first() -> list[Column]:
    return [F.desc("scheduled_time"), F.desc("run_id")]


def runs_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all runs of the refresh tasks, newest first."""
    return list_runs(Inputs(spark, data_dir).read(TASK_RUNS), REFRESH_TASK_PATTERNS)


def runs_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed runs of the refresh tasks with their errors, newest first."""
    return list_runs(
        Inputs(spark, data_dir).read(TASK_RUNS), REFRESH_TASK_PATTERNS, "FAILED"
    )


def gold_runs_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed dimension and fact merges with their errors, newest first."""
    return list_runs(
        Inputs(spark, data_dir).read(TASK_RUNS), GOLD_TASK_PATTERNS, "FAILED"
    )


def gold_runs_succeeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the successful dimension and fact merges, newest first."""
    return list_runs(
        Inputs(spark, data_dir).read(TASK_RUNS), GOLD_TASK_PATTERNS, "SUCCEEDED"
    )


def recent_runs(
    spark: SparkSession,
    data_dir: str,
    task: str = ROOT_STEP,
    hours: float = 4,
    limit: int = 5,
) -> DataFrame:
    """List the latest runs of a task. Defaults to five runs of the root refresh task with a four-hour lookback."""
    return get_latest_runs(
        Inputs(spark, data_dir).read(TASK_RUNS), task, timedelta(hours=hours), limit
    )


def task_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes and durations per deployment, task and day."""
    return daily_health(Inputs(spark, data_dir).read(TASK_RUNS))


def refresh_cycle_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each refresh cycle's latency and slowest task, and flag overruns of the one-minute schedule."""
    return cycle_latency(Inputs(spark, data_dir).read(TASK_RUNS))


def skipped_run_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every skipped run back through the task dependencies to the failures that caused it."""
    return skip_causes(Inputs(spark, data_dir).read(TASK_RUNS))
