"""Incremental refresh: a single stream applies the four change logs to silver and then gold.

Each cycle merges the four entities into their silver and dimension tables concurrently, then merges the fact table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import timestamp_literal
from tillhouse.model.entities import DIMENSIONS, ENTITIES, SALES, Entity
from tillhouse.model.schemas import SALE_REQUESTS
from tillhouse.operators.joins import union_all
from tillhouse.plans.journal import HistoryOf, shared_histories
from tillhouse.plans.layers import to_silver_changes
from tillhouse.plans.load import create_warehouse, load_warehouse
from tillhouse.plans.merges import merge_dimension, merge_fact, merge_silver
from tillhouse.plans.sale_requests import process_requests
from tillhouse.plans.summaries import active_totals, row_counts
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.follow import get_batch_id, start_stream, stop_gracefully
from tillhouse.streaming.run_log import (
    GOLD_STEPS,
    ROOT_STEP,
    SILVER_STEPS,
    RefreshCycle,
)


class RefreshStopped(RuntimeError):
    """Raised when a stop is requested. The next run resumes where the refresh left off."""


@dataclass(frozen=True)
class Refresh:
    """Incrementally updates a loaded warehouse from its internal change logs and, if given, those in `logs`.

    Changes may be split across files arbitrarily, arrive out of order, and be delivered more than once.

    Attributes:
        since: Skip changes with an earlier `batch_ts`, which the initial load already reflects.
        processing_clock: Timestamp versions with the cycle's processing time instead of their `batch_ts`.
            All changes in a cycle are then treated as one batch.
        should_stop: Called with each step's name before it starts; returning True stops the refresh there.
    """

    warehouse: Warehouse
    logs: Inputs | None = None
    since: datetime | None = None
    processing_clock: bool = False
    should_stop: Callable[[str], bool] | None = None

    def run(self, every: str | None = None) -> StreamingQuery:
        """Apply all pending changes and stop, or run continuously if `every` specifies a trigger interval."""
        self.warehouse.require_loaded()
        sources = [
            source for source in (self.logs, self.warehouse.own_logs()) if source
        ]
        stream_df = union_all(
            (self._changes(entity, sources) for entity in ENTITIES), pad=True
        )
        checkpoint_location = self.warehouse.stream_position(
            self.warehouse.state_area(), "refresh", sources[0]
        )
        return start_stream(stream_df, checkpoint_location, self._cycle, every)

    def _changes(self, entity: Entity, sources: list[Inputs]) -> DataFrame:
        """Read an entity's change logs as a stream with a single struct column named after the entity."""
        log_df = union_all(source.stream(entity.log) for source in sources)
        if self.since:
            log_df = log_df.filter(F.col("batch_ts") >= timestamp_literal(self.since))
        return to_silver_changes(entity, log_df).select(
            F.struct("*").alias(entity.name)
        )

    def _cycle(self, batch_df: DataFrame) -> None:
        spark = self.warehouse.spark
        # Include `since` in the ID because it determines which changes are read from the same files.
        delivery_id = (
            f"{batch_id} since {self.since}"
            if (batch_id := get_batch_id(spark))
            else None
        )
        with RefreshCycle(self.warehouse) as cycle, shared_histories(
            spark
        ) as get_history:
            self._step(cycle, ROOT_STEP, Warehouse.require_loaded)
            branches = (
                partial(self._branch, cycle, batch_df, entity, delivery_id, get_history)
                for entity in ENTITIES
            )
            run_concurrently(spark, branches)
            self._step(cycle, GOLD_STEPS[SALES], merge_fact, get_history)

    def _branch(
        self,
        cycle: RefreshCycle,
        batch_df: DataFrame,
        entity: Entity,
        delivery_id: str | None,
        get_history: HistoryOf,
    ) -> None:
        changes_df = batch_df.filter(F.isnotnull(entity.name)).select(
            f"{entity.name}.*"
        )
        if self.processing_clock:
            changes_df = changes_df.withColumn(
                "effective_ts", timestamp_literal(cycle.scheduled_time)
            )
        self._step(
            cycle,
            SILVER_STEPS[entity],
            merge_silver,
            entity,
            changes_df,
            delivery_id,
            get_history,
        )
        if entity in DIMENSIONS:
            self._step(cycle, GOLD_STEPS[entity], merge_dimension, entity, get_history)

    def _step(
        self, cycle: RefreshCycle, name: str, action: Callable[..., None], *args
    ) -> None:
        with cycle.step(name):
            if self.should_stop and self.should_stop(name):
                raise RefreshStopped(f"Stopped before {name}.")
            action(self.warehouse, *args)


def incremental_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply all pending changes, loading the warehouse first if needed, and summarize silver and gold."""
    warehouse = Warehouse(spark, root)
    inputs = Inputs(spark, data_dir)
    if not warehouse.is_loaded():
        load_warehouse(warehouse, inputs)
    Refresh(warehouse, inputs).run()
    return active_totals(warehouse)


def clean_start_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create empty tables and populate silver and gold from the change logs, without an initial load."""
    warehouse = Warehouse(spark, root)
    create_warehouse(warehouse)
    Refresh(warehouse, Inputs(spark, data_dir)).run()
    return active_totals(warehouse)


def continuous_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, run_seconds: float = 0
) -> DataFrame:
    """Refresh every minute using processing time, stop after `run_seconds`, and summarize the tables.

    At least one cycle is completed. Calling this again with the same root resumes the refresh.
    """
    warehouse = Warehouse(spark, root)
    inputs = Inputs(spark, data_dir)
    if not warehouse.is_loaded():
        load_warehouse(warehouse, inputs)
    query = Refresh(warehouse, inputs, processing_clock=True).run(every="1 minute")
    if run_seconds:
        query.awaitTermination(run_seconds)
    stop_gracefully(query)
    return active_totals(warehouse)


def append_and_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run an end-to-end check: load, process sale requests, refresh, and return before and after row counts."""
    warehouse = Warehouse(spark, root)
    inputs = Inputs(spark, data_dir)
    load_warehouse(warehouse, inputs)
    # These counts are pinned to the table versions just loaded, regardless of when they are evaluated.
    counts_before_df = row_counts(warehouse).withColumnRenamed(
        "row_count", "rows_before"
    )
    process_requests(warehouse, inputs.read(SALE_REQUESTS), inputs, real_stores=True)
    Refresh(warehouse).run()
    return counts_before_df.join(
        row_counts(warehouse).withColumnRenamed("row_count", "rows_after"),
        ["layer", "table_name"],
    )
