"""Change data capture (CDC) for bronze writes that have no change log, such as full snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_literal
from tillhouse.model.entities import Entity
from tillhouse.model.schemas import FLAG, STRING, define_schema
from tillhouse.operators.changes import diff_snapshots
from tillhouse.operators.joins import flag_matching
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.plans.layers import LoadedTables
from tillhouse.sources.layouts import key_range_layout
from tillhouse.sources.warehouse import Warehouse

# Number of `change_seq` values reserved for each version of a bronze table.
_CHANGES_PER_COMMIT = 2**40


def capture_changes(
    warehouse: Warehouse, entity: Entity, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Store and return the row-level changes between two snapshots of `entity`."""
    schema = define_schema(
        f"{entity.name}_captured",
        change_action=STRING,
        is_update=FLAG,
        **entity.source.fields,
    )
    change_log = warehouse.table("ops", schema, key_range_layout(entity.bronze_key[0]))
    change_log.replace(
        diff_snapshots(
            entity.source.conform(before_df),
            entity.source.conform(after_df),
            entity.bronze_key,
        )
    )
    return change_log.read()


def sync_bronze(
    warehouse: Warehouse, newer: LoadedTables, entity: Entity, as_of: datetime
) -> None:
    """Overwrite a bronze table with a newer snapshot, and record the diff as one batch for the refresh.

    The refresh works by key, so a key that only loses one of several rows is not reported as deleted.
    """
    bronze = warehouse.bronze(entity)
    key = entity.bronze_key
    snapshot_df = newer.bronze(entity)
    changes_df = flag_matching(
        diff_snapshots(bronze.read(), snapshot_df, key), snapshot_df, key, "key_remains"
    )
    changes_df = changes_df.filter(
        "change_action = 'INSERT' OR is_update OR NOT key_remains"
    ).distinct()
    numbered_df, _ = add_row_numbers(
        changes_df,
        ["change_action", *key, F.xxhash64(*entity.bronze.columns)],
        "position",
    )
    record_changes(
        warehouse, entity, numbered_df.withColumn("batch_ts", timestamp_literal(as_of))
    )
    bronze.replace(snapshot_df, bronze.marks)


def record_changes(warehouse: Warehouse, entity: Entity, changes_df: DataFrame) -> None:
    """Append changes to the warehouse's internal change log in `position` order, just before bronze commits them.

    The log is written first so that a failure between the two writes only repeats changes, which is idempotent.
    """
    base_seq = warehouse.bronze(entity).version * _CHANGES_PER_COMMIT
    sequenced_df = changes_df.withColumn(
        "change_seq", F.pmod("position", F.lit(_CHANGES_PER_COMMIT)) + base_seq
    )
    warehouse.own_logs().deliver(entity.log, entity.log.pad(sequenced_df))
