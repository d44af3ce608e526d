import shutil
import time
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import Sql, bag, insert, read_input, collect_dicts, write_input
from tillhouse import commands
from tillhouse.audits.runs import cycle_latency, skip_causes
from tillhouse.model.entities import CUSTOMER, DIMENSIONS, ENTITIES, ITEM, SALES, STORE
from tillhouse.plans.capture import sync_bronze
from tillhouse.plans.layers import LoadedTables
from tillhouse.plans.load import create_warehouse, load_warehouse, rebuild_warehouse
from tillhouse.plans.merges import merge_bronze, merge_fact, scd2_dim_store
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse, WarehouseNotLoaded
from tillhouse.streaming.follow import stop_gracefully
from tillhouse.streaming.refresh import Refresh, continuous_refresh
from tillhouse.streaming.run_log import GOLD_STEPS

GOLD_SQL = {
    CUSTOMER: "scd2_dim_customer",
    ITEM: "scd1_dim_item",
    STORE: "scd2_dim_store",
    SALES: "merge_fact_store_sales",
}


@pytest.fixture(scope="module")
def templates(spark, awkward_dir, tmp_path_factory) -> Path:
    """Create loaded and empty warehouse templates; each test gets its own copy."""
    folder = tmp_path_factory.mktemp("templates")
    load_warehouse(Warehouse(spark, str(folder / "loaded")), Inputs(spark, awkward_dir))
    create_warehouse(Warehouse(spark, str(folder / "blank")))
    return folder


@pytest.fixture
def warehouse(spark, templates, tmp_path) -> Warehouse:
    return Warehouse(
        spark, shutil.copytree(templates / "loaded", str(tmp_path / "warehouse"))
    )


@pytest.fixture
def blank(spark, templates, tmp_path) -> Warehouse:
    return Warehouse(
        spark, shutil.copytree(templates / "blank", str(tmp_path / "warehouse"))
    )


def deliver(source_dir: str, logs: Path, predicate) -> None:
    for entity in ENTITIES:
        write_input(
            logs,
            entity.log,
            [
                row
                for row in read_input(source_dir, entity.log)
                if predicate(entity, row)
            ],
        )


def refresh(warehouse: Warehouse, logs: Path | str, **options) -> None:
    """Run a single refresh using only persisted state."""
    Refresh(
        Warehouse(warehouse.spark, warehouse.root),
        Inputs(warehouse.spark, str(logs)),
        **options,
    ).run()


def stop_before_gold(warehouse: Warehouse, logs: Path, **options) -> None:
    with pytest.raises(StreamingQueryException, match="RefreshStopped"):
        refresh(
            warehouse,
            logs,
            should_stop=lambda step: step in GOLD_STEPS.values(),
            **options,
        )


def assert_refreshed(warehouse: Warehouse, folder: str) -> None:
    sql = Sql(folder)
    for entity in ENTITIES:
        sql.assert_equal(
            warehouse.silver(entity).read(), f"FROM ${{merge_silver_{entity.name}}}"
        )
        sql.assert_equal(warehouse.gold(entity).read(), f"FROM ${{{GOLD_SQL[entity]}}}")


def versions(warehouse: Warehouse) -> list[int]:
    return [table.version for tables in warehouse.layers().values() for table in tables]


def sale(day: int, ticket: int, store: int = 1) -> dict:
    keys = {
        "ss_ticket_number": ticket,
        "ss_item_sk": 1,
        "ss_customer_sk": 1,
        "ss_store_sk": store,
    }
    return insert(day, **keys, ss_quantity=1, ss_sales_price=Decimal(2))


def write_dimension_logs(logs: Path) -> None:
    for entity in DIMENSIONS:
        write_input(logs, entity.log, [insert(1, **{entity.bronze_key[0]: 1})])


def fact_tickets(warehouse: Warehouse) -> list[int]:
    return sorted(
        row["ticket_number"] for row in collect_dicts(warehouse.gold(SALES).read())
    )


def test_store_insert_and_delete_in_same_batch_retracts_its_sales(blank, tmp_path):
    write_dimension_logs(tmp_path)
    write_input(tmp_path, SALES.log, [sale(1, ticket=1)])
    tables = (blank.silver(STORE), blank.gold(STORE), blank.gold(SALES))
    same_batch_change = insert(1, s_store_sk=1) | {"change_seq": 2}
    for action, expected_count in ((None, 1), ("DELETE", 0), ("INSERT", 1)):
        write_input(
            tmp_path,
            STORE.log,
            [same_batch_change | {"change_action": action}] if action else [],
        )
        refresh(blank, tmp_path)
        assert [table.read().count() for table in tables] == [expected_count] * 3


def test_run_log_records_stopped_refresh_and_retry(blank, tmp_path):
    write_input(tmp_path, STORE.log, [insert(1, s_store_sk=1)])
    with pytest.raises(StreamingQueryException, match="RefreshStopped"):
        refresh(blank, tmp_path, should_stop=lambda step: step == GOLD_STEPS[STORE])
    assert (blank.silver(STORE).read().count(), blank.gold(STORE).read().count()) == (
        1,
        0,
    )
    refresh(blank, tmp_path)
    assert blank.gold(STORE).read().count() == 1

    run_log_df = blank.run_log().read()
    unsuccessful_df = run_log_df.filter("task_state <> 'SUCCEEDED'").select(
        "cycle_id", "task_name", "task_state"
    )
    assert sorted(unsuccessful_df.collect()) == [
        (1, GOLD_STEPS[STORE], "FAILED"),
        (1, GOLD_STEPS[SALES], "SKIPPED"),
    ]
    cycles_df = cycle_latency(run_log_df).select(
        "cycle_id", "run_count", "all_succeeded"
    )
    assert sorted(cycles_df.collect()) == [(1, 9, False), (2, 9, True)]
    assert skip_causes(run_log_df).select("cause_task", "hops").collect() == [
        (GOLD_STEPS[STORE], 1)
    ]


def test_restart_does_not_journal_same_batch_twice(blank, tmp_path, monkeypatch):
    write_input(
        tmp_path,
        ITEM.log,
        [insert(1, i_item_sk=1), insert(1, i_item_sk=1), insert(2, i_item_sk=None)],
    )
    stop_before_gold(blank, tmp_path)
    appended_paths, original_append = [], Table.append

    def spy_append(table: Table, *args, **kwargs) -> None:
        appended_paths.append(table.path)
        original_append(table, *args, **kwargs)

    monkeypatch.setattr(Table, "append", spy_append)
    refresh(blank, tmp_path)
    assert (
        blank.run_log().path in appended_paths
        and blank.journal(ITEM).path not in appended_paths
    )
    assert bag(blank.gold(ITEM).read().select("item_id")) == {(1,): 1}


def test_reused_batch_id_with_different_changes_is_journaled(blank, tmp_path):
    logs = tmp_path / "logs"
    other_logs = tmp_path / "other_logs"
    write_input(logs, ITEM.log, [insert(day, i_item_sk=day) for day in (1, 2)])
    write_input(other_logs, ITEM.log, [insert(3, i_item_sk=3)])
    stop_before_gold(blank, logs, since=datetime(2025, 1, 2))
    stop_before_gold(blank, logs)
    refresh(blank, other_logs)
    assert bag(blank.gold(ITEM).read().select("item_id")) == {(1,): 1, (2,): 1, (3,): 1}


def test_dimension_lagging_silver_applies_all_missed_changes(blank, tmp_path):
    logs = tmp_path / "logs"
    other_logs = tmp_path / "other_logs"
    write_input(
        logs, STORE.log, [insert(day, s_store_sk=day, s_zip="old") for day in (1, 2)]
    )
    write_input(other_logs, STORE.log, [insert(3, s_store_sk=1, s_zip="new")])
    stop_before_gold(blank, logs)
    refresh(blank, other_logs)
    stores_df = blank.gold(STORE).read().select("store_id", "store_zip", "current_flag")
    assert sorted(stores_df.collect()) == [
        (1, "new", True),
        (1, "old", False),
        (2, "old", True),
    ]


def test_sparse_updates_write_only_affected_rows(spark, data_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_warehouse(warehouse, Inputs(spark, data_dir))
    keys = Sql(data_dir).rows("""
        SELECT ticket_number, item_id, max(customer_id), max(store_id) FROM ${gold_fact_store_sales}
        SEMI JOIN (SELECT ticket_number, item_id FROM ${silver_store_sales} GROUP BY ALL HAVING count(*) = 1)
        USING (ticket_number, item_id) GROUP BY ALL ORDER BY ALL
    """)
    key_columns = ("ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_store_sk")
    updates = [
        sale(1, 0) | dict(zip(key_columns, key, strict=True))
        for key in keys[:: len(keys) // 20]
    ]
    write_input(
        tmp_path,
        SALES.log,
        [row | {"change_seq": n, "ss_quantity": 777} for n, row in enumerate(updates)],
    )

    existing_files = set(Path(warehouse.root).rglob("part-*.parquet"))
    refresh(warehouse, tmp_path)
    for table in (
        warehouse.journal(SALES),
        warehouse.silver(SALES),
        warehouse.gold(SALES),
    ):
        new_files = set(Path(table.path).rglob("part-*.parquet")) - existing_files
        assert sum(pq.read_metadata(file).num_rows for file in new_files) == 2 * len(
            updates
        )
        assert table.read().filter("quantity = 777").count() == len(updates)


def test_new_scd2_version_does_not_rewrite_closed_versions(blank, tmp_path):
    write_input(
        tmp_path,
        STORE.log,
        [insert(day, s_store_sk=1, s_zip=str(day)) for day in range(1, 21)],
    )
    refresh(blank, tmp_path)
    existing_files = set(blank.gold(STORE).read().inputFiles())
    write_input(tmp_path, STORE.log, [insert(21, s_store_sk=1, s_zip="21")])
    refresh(blank, tmp_path)
    written_df = blank.spark.read.parquet(
        *set(blank.gold(STORE).read().inputFiles()) - existing_files
    )
    assert sorted(written_df.select("store_zip").dropna().collect()) == [
        ("20",),
        ("21",),
    ]
    assert blank.gold(STORE).read().count() == 21


def test_appended_sales_and_external_changes_both_merge_into_fact(blank, tmp_path):
    write_dimension_logs(tmp_path)
    commands.mirror(blank, str(tmp_path))
    # This delete targets the ticket number the append will allocate and has a far-future timestamp.
    future_delete = sale(2, ticket=8) | {
        "change_action": "DELETE",
        "batch_ts": datetime(2999, 1, 1),
    }
    write_input(tmp_path, SALES.log, [sale(1, ticket=7), future_delete])
    commands.add_sales(blank, count=2, real_stores=True, logs=str(tmp_path))
    refresh(blank, tmp_path)
    assert fact_tickets(blank) == [7, 8, 9]


def test_refresh_after_rebuild_skips_mirrored_changes_without_losing_new_ones(
    blank, tmp_path
):
    write_input(
        tmp_path,
        STORE.log,
        [insert(day, s_store_sk=1, s_zip=str(day)) for day in (1, 3)],
    )
    commands.mirror(blank, str(tmp_path))
    rebuild_warehouse(Warehouse(blank.spark, blank.root))
    late_changes = [
        insert(2, s_store_sk=1, s_zip="2"),
        insert(2, s_store_sk=2) | {"change_seq": 9},
    ]
    write_input(
        tmp_path, STORE.log, [*late_changes, insert(4, s_store_sk=1, s_zip="4")]
    )
    refresh(blank, tmp_path)
    stores_df = blank.gold(STORE).read().select("store_id", "store_zip", "current_flag")
    assert sorted(stores_df.collect()) == [
        (1, "3", False),
        (1, "4", True),
        (2, None, True),
    ]


def test_fact_merge_after_restore_recovers_rows_loaded_since_backup(blank, tmp_path):
    logs = tmp_path / "logs"
    backup_dir = str(tmp_path / "backup")
    write_dimension_logs(logs)
    write_input(logs, SALES.log, [sale(1, ticket=1), sale(2, ticket=2, store=2)])
    refresh(blank, logs)
    commands.backup(blank, backup_dir, "gold/fact_store_sales")
    write_input(logs, STORE.log, [insert(3, s_store_sk=2)])
    refresh(blank, logs)
    commands.restore(blank, backup_dir, "gold/fact_store_sales")
    merge_fact(blank)
    assert fact_tickets(blank) == [1, 2]


def test_streaming_refresh_resumes_and_loads_pending_sale_for_late_arriving_store(
    spark, blank, tmp_path
):
    refresh_job = Refresh(
        blank, Inputs(spark, str(tmp_path)), since=datetime(2025, 1, 2)
    )
    for entity in DIMENSIONS:
        write_input(tmp_path, entity.log, [insert(2, **{entity.bronze_key[0]: 1})])
    write_input(
        tmp_path,
        SALES.log,
        [sale(1, ticket=1), sale(2, ticket=2), sale(3, ticket=3, store=2)],
    )
    stop_gracefully(refresh_job.run(every="1 second"))
    assert fact_tickets(blank) == [2]

    query = refresh_job.run(every="1 second")
    initial_version = blank.gold(SALES).version
    write_input(tmp_path, STORE.log, [insert(4, s_store_sk=2)])
    deadline = time.monotonic() + 180
    while (
        query.isActive
        and blank.gold(SALES).version == initial_version
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    stop_gracefully(query)
    assert fact_tickets(blank) == [2, 3]
    assert blank.waiting_lines().read().isEmpty()


def test_backlog_is_applied_as_one_batch_stamped_with_processing_time(
    spark, warehouse, awkward_dir
):
    continuous_refresh(spark, awkward_dir, warehouse.root)
    [(scheduled_time,)] = (
        warehouse.run_log().read().select("scheduled_time").distinct().collect()
    )
    single_batch_sql = f"""
        WITH customer_changes AS (
            SELECT * REPLACE (
                dense_rank() OVER (ORDER BY batch_ts, change_seq) AS change_seq, TIMESTAMP '{scheduled_time}' AS batch_ts
            )
            FROM main.customer_changes
        )
        FROM ${{scd2_dim_customer}}
    """
    Sql(awkward_dir).assert_equal(warehouse.gold(CUSTOMER).read(), single_batch_sql)


def test_refresh_applies_changes_captured_from_snapshots(spark, blank, tmp_path):
    snapshots = {
        1: [(1, "red"), (2, "red"), (3, "red"), (3, "red")],
        2: [(2, "blue"), (3, "red"), (4, None)],
    }
    for day, items in snapshots.items():
        folder = tmp_path / f"day_{day}"
        write_input(
            folder,
            ITEM.source,
            [{"i_item_sk": key, "i_color": color} for key, color in items],
        )
        sync_bronze(
            blank, LoadedTables(spark, str(folder)), ITEM, datetime(2025, 1, day)
        )
    Refresh(blank).run()
    assert (
        sorted(blank.bronze(ITEM).read().select("i_item_sk", "i_color").collect())
        == snapshots[2]
    )
    assert (
        sorted(blank.gold(ITEM).read().select("item_id", "color").collect())
        == snapshots[2]
    )
    assert blank.silver(ITEM).read().filter("is_deleted").select(
        "item_id"
    ).collect() == [(1,)]


def test_partitioned_bronze_merge_is_idempotent(spark, warehouse, awkward_dir):
    for _ in range(2):
        merge_bronze(warehouse, CUSTOMER, Inputs(spark, awkward_dir).read(CUSTOMER.log))
        Sql(awkward_dir).assert_equal(
            warehouse.bronze(CUSTOMER).read(), "FROM ${merge_bronze_customer}"
        )


def test_new_load_resets_refresh_progress(blank, tmp_path):
    write_input(tmp_path, ITEM.log, [insert(1, i_item_sk=1)])
    refresh(blank, tmp_path)
    create_warehouse(blank)
    refresh(blank, tmp_path)
    assert blank.gold(ITEM).read().count() == 1


def test_merge_job_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse(spark)
    scd2_dim_store(spark, awkward_dir, warehouse.root)
    versions_before = versions(warehouse), warehouse.journal(STORE).version
    scd2_dim_store(spark, awkward_dir, warehouse.root)
    assert (versions(warehouse), warehouse.journal(STORE).version) == versions_before


def test_refresh_requires_completed_load_and_log_directory(spark, blank, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh(blank, tmp_path / "misspelt")
    with pytest.raises(KeyboardInterrupt), blank.loading():
        raise KeyboardInterrupt
    with pytest.raises(WarehouseNotLoaded):
        refresh(blank, tmp_path)
