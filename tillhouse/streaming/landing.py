"""Ingest an at-least-once stream into a landing table, writing each row exactly once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import timestamp_literal
from tillhouse.model.entities import Entity
from tillhouse.operators.changes import CHANGE_ID_COLUMNS
from tillhouse.operators.joins import matching, not_matching
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.tables import VERSION, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.follow import start_stream

# Key in `Table.marks` for the high-water mark: the latest timestamp ingested so far.
_LATEST_TIME_KEY = "latest_time"


def append_deduplicated(
    table: Table, batch_df: DataFrame, key_columns: list[str]
) -> None:
    """Deduplicate `batch_df` and append the rows not already in the table, making batch replays idempotent.

    The table is partitioned by a timestamp that duplicates share, so only the batch's time range is scanned.
    """
    min_ts, max_ts = get_time_range(batch_df, table.layout.column)
    if min_ts is None:
        return
    existing_df = matching(
        read_landed_between(table, min_ts, max_ts), batch_df, key_columns
    )
    high_water_mark = max(table.marks.get(_LATEST_TIME_KEY, ""), max_ts.isoformat())
    table.append(
        not_matching(batch_df.dropDuplicates(key_columns), existing_df, key_columns),
        {_LATEST_TIME_KEY: high_water_mark},
    )


def read_landed_between(
    table: Table, start_ts: datetime, end_ts: datetime = datetime.max
) -> DataFrame:
    """Read landed rows in an inclusive time range, skipping versions whose high-water mark is before `start_ts`."""
    after_version = next(
        (
            version
            for version, marks in table.past_marks()
            if marks[_LATEST_TIME_KEY] < start_ts.isoformat()
        ),
        0,
    )
    in_range = F.col(table.layout.column).between(
        timestamp_literal(start_ts), timestamp_literal(end_ts)
    )
    return table.read_after(after_version).drop(VERSION).filter(in_range)


def get_time_range(
    df: DataFrame, column: str
) -> tuple[datetime | None, datetime | None]:
    return tuple(df.agg(F.min(column), F.max(column)).first())


def land_changes(
    warehouse: Warehouse,
    logs: Inputs,
    entity: Entity,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream an entity's raw change log into `Warehouse.landed`, dropping duplicates but keeping invalid rows."""
    table = warehouse.landed(entity)
    checkpoint_location = warehouse.stream_position("ops", entity.log.name, logs)
    return start_stream(
        logs.stream(entity.log),
        checkpoint_location,
        lambda batch_df: append_deduplicated(table, batch_df, CHANGE_ID_COLUMNS),
        trigger_interval,
    )
